"""Find callers with similar sets of called numbers using MinHash LSH and exact verification."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tollwatch.operators.filters import filter_not_null
from tollwatch.operators.joins import join_skewed_groups
from tollwatch.schemas import CALLED_COL, CALLER_COL
from tollwatch.scratch import materialize

HASHES_PER_BAND = 4
CALLERS_PER_TILE = 1000
NUMBERS_PER_PARTITION = 10_000


def find_similar_callers(
    calls: DataFrame,
    min_similarity: float = 0.5,
    more_than: int = 10,
    false_negative_rate: float = 0.005,
) -> DataFrame:
    """Return caller pairs whose called numbers have a Jaccard similarity of at least ``min_similarity``.

    Only callers with over ``more_than`` distinct numbers are compared. Returned metrics are exact.
    A pair at the threshold is missed with probability ``false_negative_rate``. More similar pairs
    are missed far less often, and identical sets are always found.
    """
    call_pairs = _get_candidate_dials(calls, min_similarity, more_than)
    band_collision_prob = min(min_similarity**HASHES_PER_BAND, 1 - false_negative_rate)
    num_bands = math.ceil(
        math.log(false_negative_rate) / math.log(1 - band_collision_prob)
    )
    candidates = _generate_candidate_pairs(
        _assign_lsh_buckets(call_pairs, num_bands)
    ).where(
        least("a.shared", "b.shared")
        >= min_similarity * greatest("a.numbers", "b.numbers")
    )
    distinct_candidates = candidates.select(
        col(f"a.{CALLER_COL}"),
        col(f"b.{CALLER_COL}").alias("caller_b"),
        (col("a.numbers") + col("b.numbers")).alias("both_sizes"),
    ).distinct()

    called_numbers = call_pairs.select(CALLER_COL, CALLED_COL)
    shared_count = count("*")
    return (
        join_skewed_groups(called_numbers, distinct_candidates, [CALLER_COL])
        .join(
            called_numbers.withColumnRenamed(CALLER_COL, "caller_b"),
            ["caller_b", CALLED_COL],
            "semi",
        )
        .groupBy(col(CALLER_COL).alias("caller_a"), "caller_b")
        .agg(
            shared_count.alias("shared_count"),
            (shared_count / (F.max("both_sizes") - shared_count)).alias("similarity"),
        )
        .where(col("similarity") >= min_similarity)
    )


def _get_candidate_dials(
    calls: DataFrame, min_similarity: float, more_than: int
) -> DataFrame:
    """Return distinct (caller, called number) pairs for callers that could reach ``min_similarity``.

    A caller qualifies only if at least that fraction of its numbers is also called by someone else.
    Each row includes the caller's total (``numbers``) and ``shared`` counts of called numbers.
    """
    call_pairs = materialize(
        filter_not_null(calls, CALLER_COL, CALLED_COL)
        .select(CALLER_COL, CALLED_COL)
        .distinct()
    )
    unshared_numbers = (
        call_pairs.groupBy(CALLED_COL)
        .agg(count("*").alias("callers"), F.min(CALLER_COL).alias(CALLER_COL))
        .where("callers = 1")
    )
    count_deltas = call_pairs.select(
        CALLER_COL, lit(1).alias("numbers"), lit(1).alias("shared")
    ).union(unshared_numbers.select(CALLER_COL, lit(0), lit(-1)))
    eligible_callers = (
        count_deltas.groupBy(CALLER_COL)
        .agg(F.sum("numbers").alias("numbers"), F.sum("shared").alias("shared"))
        .where(
            (col("numbers") > more_than)
            & (col("shared") >= min_similarity * col("numbers"))
        )
    )
    return materialize(join_skewed_groups(call_pairs, eligible_callers, [CALLER_COL]))


def _assign_lsh_buckets(call_pairs: DataFrame, num_bands: int) -> DataFrame:
    """Assign one LSH bucket per caller and band. Sharing one popular number does not imply a collision."""
    min_hashes = (
        F.min(xxhash64("number", "band", lit(i))) for i in range(HASHES_PER_BAND)
    )
    salt = pmod("number", ceil(col("numbers") / NUMBERS_PER_PARTITION))
    return materialize(
        call_pairs.withColumn("number", xxhash64(CALLED_COL))
        # Co-locate each caller's numbers so partial aggregation reduces the per-band rows before the shuffle.
        .repartition(CALLER_COL, salt)
        .sortWithinPartitions(CALLER_COL)
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy(CALLER_COL, "numbers", "shared", "band")
        .agg(xxhash64(*min_hashes).alias("bucket"))
        .select("bucket", struct(CALLER_COL, "numbers", "shared").alias("caller"))
    )


def _generate_candidate_pairs(buckets: DataFrame) -> DataFrame:
    """Self-join each bucket into caller pairs ``a`` < ``b``, tiling large buckets across tasks to limit skew."""
    bucket_sizes = (
        buckets.groupBy("bucket").agg(count("*").alias("members")).where("members > 1")
    )
    num_blocks = ceil(col("members") / CALLERS_PER_TILE)
    tiles = join_skewed_groups(buckets, bucket_sizes, ["bucket"]).select(
        "bucket",
        pmod(xxhash64("caller"), num_blocks).alias("own_strip"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other_strip"),
        "caller",
    )
    left = tiles.toDF("bucket", "row", "column", "a")
    right = tiles.toDF("bucket", "column", "row", "b")
    return left.join(right, ["bucket", "row", "column"]).where("a < b")
