"""Skew-aware joins that broadcast the small side when it fits and salt hot keys otherwise."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import eq

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    equal_null,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from tollwatch.operators.columns import with_column_once
from tollwatch.scratch import ScratchTable, materialize

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 16 * 2**20
ROWS_PER_PART = 500_000
# A key outside the top 10,000 has less than 1/10,000 of the rows and needs no salting.
SPLIT_KEYS = 10_000
MAX_BLOOM_FILTER_WORDS = 2**21


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping one copy of each join key column."""
    return _join(left, right, keys, how, equal_null)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    eq_fn: Callable[..., Column],
) -> DataFrame:
    aliases = {key: f"right_{key}" for key in keys}
    conditions = [eq_fn(col(key), col(right_key)) for key, right_key in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and add a broadcast hint if they fit within the broadcast limits."""
    table = ScratchTable(rows)
    return broadcast(table.rows) if is_broadcastable(table) else table.rows


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows with a match in ``keys``, which can be of any size. Null keys never match."""
    return join_skewed_groups(rows, keys.dropna().distinct(), keys.columns, "semi")


class BloomFilter:
    """A Bloom filter over the rows of ``keys``, sized for about ``expected`` entries.

    Each key sets three bits in one 64-bit word. The filter is capped at ``MAX_BLOOM_FILTER_WORDS``
    words, so it can always be broadcast and probed without a shuffle. Above 100 million keys, the
    false positive rate is so high that few rows are filtered out. Probed rows must have key
    columns with the same names and types.
    """

    def __init__(self, keys: DataFrame, expected: int):
        self._hash = xxhash64(*keys.columns)
        hash_col = col("filter_hash")
        word = pmod(hash_col, lit(min(expected // 4 + 1, MAX_BLOOM_FILTER_WORDS)))
        positions = (
            shiftrightunsigned(hash_col, shift).cast("int") for shift in (40, 48, 56)
        )
        masks = (
            call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions
        )
        bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
        by_word = keys.select(self._hash.alias("filter_hash")).groupBy(
            word.alias("filter_word")
        )
        self._words = broadcast(by_word.agg(bit_or(bits).alias("filter_bits")))
        self._match = [
            word == col("filter_word"),
            col("filter_bits").bitwiseAND(bits) == bits,
        ]

    def possible(self, rows: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus about 1% of the rest as false positives."""
        return self._probe(rows, "semi")

    def excluded(self, rows: DataFrame) -> DataFrame:
        """Return rows whose key is definitely absent, the complement of ``possible``."""
        return self._probe(rows, "anti")

    def _probe(self, rows: DataFrame, how: str) -> DataFrame:
        hashed = with_column_once(rows, "filter_hash", self._hash)
        return hashed.join(self._words, self._match, how).drop("filter_hash")


def join_skewed_groups(
    rows: DataFrame,
    groups: DataFrame | ScratchTable,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``groups`` without concentrating a hot key in one task.

    ``groups`` is materialized and broadcast if it is small enough. Otherwise both sides are
    shuffled, and each hot key, matched or not, is salted into a number of buckets proportional to
    its row count. For inner and semi joins, a Bloom filter drops most unmatched rows before the
    shuffle. The join is null-safe.
    """
    table = groups if isinstance(groups, ScratchTable) else ScratchTable(groups)
    group_keys = table.rows.select(*keys)
    if is_broadcastable(table):
        # Plain equality on a single integer key lets Spark build a much smaller hash table.
        use_eq = [dtype for _, dtype in group_keys.dtypes] == ["bigint"]
        use_eq = use_eq and group_keys.where(isnull(keys[0])).isEmpty()
        return _join(
            rows, broadcast(table.rows), keys, how, eq if use_eq else equal_null
        )

    if how in ("inner", "semi") and rows.select(*keys).dtypes == group_keys.dtypes:
        rows = BloomFilter(group_keys, table.count).possible(rows)
    hot_keys = materialize(
        rows.groupBy(*keys)
        .agg(ceil(count("*") / ROWS_PER_PART).cast("int").alias("part_count"))
        .where("part_count > 1")
        .orderBy(desc("part_count"))
        .limit(SPLIT_KEYS)
    )
    num_salts = coalesce("part_count", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = join_null_safe(df, broadcast(hot_keys), keys, "left")
        return joined.withColumn("group_part", salt).drop("part_count")

    # Salting by input partition id spreads even identical rows and is stable across task retries.
    salted_rows = add_salt(rows, pmod(spark_partition_id(), num_salts))
    salted_groups = add_salt(table.rows, explode(sequence(lit(0), num_salts - 1)))
    return join_null_safe(salted_rows, salted_groups, [*keys, "group_part"], how).drop(
        "group_part"
    )


def is_broadcastable(table: ScratchTable) -> bool:
    """Return whether the table is within the broadcast row and byte limits."""
    return table.count <= BROADCAST_ROWS and table.size_in_bytes <= BROADCAST_BYTES
