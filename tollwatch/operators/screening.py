"""Pre-shuffle filtering of groups that cannot exceed a threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, when, xxhash64

from tollwatch.operators.joins import BloomFilter
from tollwatch.scratch import ScratchTable


def prefilter_heavy_groups(
    df: DataFrame, keys: Sequence[str], weight: Column, threshold: Column
) -> DataFrame:
    """Keep groups whose positive weights sum to over ``threshold``, plus a few false positives.

    Each group is kept or dropped as a whole. ``df`` is scanned once eagerly, and only key hashes
    are shuffled. Hash collisions can only increase a sum, so there are no false negatives. Any
    positive weight exceeds a threshold of zero or less, so all such groups share one hash to save
    space in the shuffle and the Bloom filter.
    """
    hashed = df.withColumn(
        "group_hash", when(threshold > 0, xxhash64(*keys)).otherwise(0)
    )
    candidates = ScratchTable(
        hashed.groupBy("group_hash", threshold.alias("threshold"))
        .agg(F.sum(greatest(weight, lit(0))).alias("weight"))
        .where("weight > threshold")
        .select("group_hash")
    )
    return (
        BloomFilter(candidates.rows, candidates.count)
        .possible(hashed)
        .drop("group_hash")
    )
