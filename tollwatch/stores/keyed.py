"""Merge-on-read upserts on plain Parquet.

An upsert appends new row versions, and a read deduplicates to the latest version of each key. Write
cost therefore scales with the batch size, not the size of the affected partitions, and batches can
safely be retried, reordered or interrupted. Compaction limits read amplification.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, str_to_map, zeroifnull
from pyspark.sql.types import StructType

from tollwatch import files
from tollwatch.operators.joins import BloomFilter, join_skewed_groups
from tollwatch.operators.latest import get_latest_per_key, get_latest_wide_rows
from tollwatch.schemas import conform, create_empty_df
from tollwatch.scratch import ScratchTable

# Lower bound on the stored row size, used to derive an upper bound on key count from file size.
_MIN_ROW_BYTES = 8
_SEAL_MARKER = "_follows_sealed"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per ``key``: the one with the highest ``version`` column values.

    Columns in ``keep_least`` keep their minimum value across all versions. If ``day_col`` is given,
    it must be part of the key, and the table is partitioned by it. Compacted files are sorted by
    ``sort_by``. The layout is ``[<day_col>=<day>/]generation=<n>/origin=<compacted or upserted>/``.
    Supports a single writer and any number of concurrent readers.
    """

    path: str
    schema: StructType
    key: tuple[str, ...]
    version: tuple[str, ...]
    keep_least: tuple[str, ...] = ()
    day_col: str | None = None
    sort_by: tuple[str, ...] = ()

    def upsert(self, df: DataFrame) -> None:
        partition_exprs = {
            "generation": self._generation_of_row(df.sparkSession),
            "origin": lit("upserted"),
        }
        day_cols = [self.day_col] if self.day_col else []
        updates_df = conform(df, self.schema).withColumns(partition_exprs)
        updates_df.write.mode("append").partitionBy(
            *day_cols, *partition_exprs
        ).parquet(self.path)

    def read(
        self,
        spark: SparkSession,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> DataFrame:
        """Return the latest row per key, pruning out-of-range days before listing their files.

        Only keys upserted since the last compaction are deduplicated. All other compacted rows
        are scanned directly, with predicate pushdown and no shuffle.
        """
        paths = self._current_folders(
            spark, lambda day: _is_in_date_range(day, first_day, last_day)
        )
        compacted_paths, upserted_paths = (
            [
                subdir
                for path in paths
                if files.exists(spark, subdir := f"{path}/origin={origin}")
            ]
            for origin in ("compacted", "upserted")
        )
        base_df = self._scan(spark, compacted_paths)
        updates_df = self._scan(spark, upserted_paths)
        if not upserted_paths or not compacted_paths:
            return self.resolve(updates_df) if upserted_paths else base_df
        upserted_bytes = sum(
            files.size_in_bytes(spark, path) for path in upserted_paths
        )
        key_filter = BloomFilter(
            updates_df.select(*self.key), upserted_bytes // _MIN_ROW_BYTES
        )
        return key_filter.excluded(base_df).union(
            self.resolve(key_filter.possible(base_df).union(updates_df))
        )

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest rows for the given keys.

        Only the partitions for those keys are read, and only matching rows are shuffled.
        """
        spark = keys_df.sparkSession
        lookup_keys = ScratchTable(keys_df.select(*self.key).distinct())
        days = {None}
        if self.day_col:
            days = set(
                lookup_keys.rows.selectExpr(
                    f"collect_set(string({self.day_col}))"
                ).first()[0]
            )
        versions_df = self._scan(spark, self._current_folders(spark, days.__contains__))
        return self.resolve(
            join_skewed_groups(versions_df, lookup_keys, self.key, "semi")
        )

    def versions(self, spark: SparkSession) -> DataFrame:
        """Return all stored rows, including superseded versions."""
        return self._scan(spark, self._current_folders(spark, lambda day: True))

    def resolve(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate rows in the table's schema to the latest version per key."""
        if self.keep_least:
            return get_latest_per_key(
                versions_df, self.key, self.version, self.keep_least
            )
        return get_latest_wide_rows(versions_df, self.key, self.version)

    def maintain(self, spark: SparkSession) -> None:
        """Compact the partitions that have doubled in size since their last compaction."""
        self.compact(spark, growth=1)

    def compact(self, spark: SparkSession, growth: float = 0.0) -> None:
        """Rewrite each day partition as a new generation, dropping superseded row versions.

        A partition is skipped until its upserted size exceeds ``growth`` times its compacted
        size, so a fixed positive ``growth`` keeps write amplification bounded.
        """
        for day, generation in self._generations(spark).items():
            path = self._folder(day, generation)
            upserted_bytes = files.size_in_bytes(spark, f"{path}/origin=upserted")
            if upserted_bytes > growth * files.size_in_bytes(
                spark, f"{path}/origin=compacted"
            ):
                data_cols = [name for name in self.schema.names if name != self.day_col]
                latest_df = self.resolve(self._scan(spark, [path])).select(*data_cols)
                if self.sort_by:
                    latest_df = latest_df.sortWithinPartitions(*self.sort_by)
                files.create_dir_atomically(
                    spark,
                    self._folder(day, generation + 1),
                    lambda staging_dir: latest_df.write.parquet(
                        f"{staging_dir}/origin=compacted"
                    ),
                )

    def seal_days(self, spark: SparkSession, last_day: date) -> None:
        """Soft-delete all day partitions up to and including ``last_day``, keeping their files.

        An empty next generation is created atomically for each. ``sealed`` reads the removed rows.
        """
        for day, generation in self._generations(spark).items():
            data_paths = files.glob_paths(
                spark, f"{self._folder(day, generation)}/origin=*"
            )
            if data_paths and _is_in_date_range(day, None, last_day):
                files.create_dir_atomically(
                    spark,
                    self._folder(day, generation + 1),
                    lambda staging_dir: files.ensure_exists(
                        spark, f"{staging_dir}/{_SEAL_MARKER}"
                    ),
                )

    def sealed(self, spark: SparkSession) -> Iterator[tuple[str, int, DataFrame]]:
        """Yield ``(day, generation, rows)`` for each sealed generation whose files still exist."""
        for path, day, generation in self._listing(spark):
            if files.exists(
                spark, f"{self._folder(day, generation + 1)}/{_SEAL_MARKER}"
            ):
                yield day, generation, self.resolve(self._scan(spark, [path]))

    def superseded_folders(self, spark: SparkSession) -> list[str]:
        """Return generation paths that new readers no longer use, for a retention job to delete."""
        latest_by_day = self._generations(spark)
        return [
            path
            for path, day, generation in self._listing(spark)
            if generation < latest_by_day[day]
        ]

    def _scan(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(spark, self.schema)
        reader = spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def _folder(self, day: str | None, generation: int | str) -> str:
        parent = f"{self.path}/{self.day_col}={day}" if self.day_col else self.path
        return f"{parent}/generation={generation}"

    def _current_folders(
        self, spark: SparkSession, day_filter: Callable[[str], bool]
    ) -> list[str]:
        generations = self._generations(spark).items()
        return [
            self._folder(day, generation)
            for day, generation in generations
            if day_filter(day)
        ]

    def _listing(self, spark: SparkSession) -> Iterator[tuple[str, str | None, int]]:
        """Yield ``(path, day, generation)`` for each generation directory.

        Days stay strings because Spark supports the years 0 and 10000, but Python dates do not.
        """
        for path in files.glob_paths(spark, self._folder("*", "*")):
            day, generation = (
                segment.rpartition("=")[2] for segment in path.split("/")[-2:]
            )
            yield path, day if self.day_col else None, int(generation)

    def _generations(self, spark: SparkSession) -> dict[str | None, int]:
        """Return the latest generation number for each day."""
        latest_by_day: dict[str | None, int] = {}
        for _, day, generation in self._listing(spark):
            latest_by_day[day] = max(generation, latest_by_day.get(day, 0))
        return latest_by_day

    def _generation_of_row(self, spark: SparkSession) -> Column:
        nonzero_generations = {
            day: gen for day, gen in self._generations(spark).items() if gen
        }
        if not nonzero_generations or not self.day_col:
            return lit(nonzero_generations.get(None, 0))
        map_entries = ",".join(
            f"{day}:{gen}" for day, gen in nonzero_generations.items()
        )
        generation_by_day = str_to_map(lit(map_entries))
        return zeroifnull(
            generation_by_day[col(self.day_col).cast("string")].cast("int")
        )


def _is_in_date_range(
    day: str | None, first_day: date | None, last_day: date | None
) -> bool:
    if day is None:
        return True
    ymd = tuple(map(int, day.rsplit("-", 2)))
    meets_lower_bound = first_day is None or ymd >= (
        first_day.year,
        first_day.month,
        first_day.day,
    )
    return meets_lower_bound and (
        last_day is None or ymd <= (last_day.year, last_day.month, last_day.day)
    )
