"""Unsupervised behavioural segmentation of callers using k-means clustering."""

from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    log1p,
    stddev_pop,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tollwatch.analysis.callers import is_short_call
from tollwatch.operators.filters import filter_not_null
from tollwatch.schemas import (
    CALLED_COL,
    CALLER_COL,
    DOUBLE,
    record,
    create_single_row_df,
)
from tollwatch.stores.snapshots import SnapshotTable

FEATURES = ("row_count", "distinct_called_count", "short_count", "spend")
SEGMENTATION_SCHEMA = record(
    means=ArrayType(DOUBLE),
    scales=ArrayType(DOUBLE),
    centres=ArrayType(ArrayType(DOUBLE)),
)


def build_caller_features(calls: DataFrame) -> DataFrame:
    """Aggregate calls into one row of clustering features per caller."""
    return (
        filter_not_null(calls, CALLER_COL)
        .groupBy(CALLER_COL)
        .agg(
            count("*").alias("row_count"),
            count_distinct(CALLED_COL).alias("distinct_called_count"),
            count_if(is_short_call()).alias("short_count"),
            F.sum(greatest("val_euro", lit(0.0))).alias("spend"),
        )
    )


@dataclass(frozen=True)
class Segmentation:
    """K-means cluster centres fitted on log-transformed, standardised features."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, features: DataFrame, num_segments: int = 8, seed: int = 0
    ) -> "Segmentation":
        log_features = [log1p(name) for name in FEATURES]
        means, stddevs = features.agg(
            array(*(zeroifnull(avg(value)) for value in log_features)),
            array(*(zeroifnull(stddev_pop(value)) for value in log_features)),
        ).first()
        scales = [1 / stddev if stddev > 1e-12 else 0.0 for stddev in stddevs]
        points = features.select(_scale_features(means, scales))
        # With at most num_segments distinct points, skip k-means and use them as the centres.
        centres = [row.point for row in points.distinct().take(num_segments + 1)]
        if len(centres) > num_segments:
            vectors = points.select(array_to_vector(col("point")).alias("features"))
            model = KMeans(k=num_segments, seed=seed, tol=0.01, solver="row").fit(
                vectors
            )
            centres = [centre.tolist() for centre in model.clusterCenters()]
        return cls(means, scales, sorted(centres) or [[0.0] * len(FEATURES)])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segmentation":
        saved = SnapshotTable(path, SEGMENTATION_SCHEMA).read(spark).first()
        if saved is None:
            raise FileNotFoundError(f"no segmentation has been saved under {path}")
        return cls(**saved.asDict())

    def save(self, spark: SparkSession, path: str) -> None:
        SnapshotTable(path, SEGMENTATION_SCHEMA).write(
            create_single_row_df(spark, **asdict(self))
        )

    def assign(self, features: DataFrame) -> DataFrame:
        """Add ``segment``, the index of the nearest centre, numbered by ascending call volume."""
        distances_sql = ", ".join(
            " + ".join(
                f"pow(point[{axis}] - {value!r}D, 2)"
                for axis, value in enumerate(centre)
            )
            for centre in self.centres
        )
        nearest = array_position("distances", array_min("distances")) - 1
        points = features.select("*", _scale_features(self.means, self.scales))
        with_distances = points.withColumn("distances", expr(f"array({distances_sql})"))
        return with_distances.select(
            *features.columns, nearest.cast("int").alias("segment")
        )


def _scale_features(means: list[float], scales: list[float]) -> Column:
    params = zip(FEATURES, means, scales)
    return array(*((log1p(name) - mean) * scale for name, mean, scale in params)).alias(
        "point"
    )
