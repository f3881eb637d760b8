"""Split a corpus into equal shards with a two-pass external shuffle, without Python on executors.

The first pass distributes records into buckets by a seeded hash. The second loads each bucket in
its own task, applies a Fisher-Yates shuffle and writes it. The concatenated buckets form a
uniform permutation of the corpus, which is split into evenly sized shards.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    ceil,
    col,
    collect_list,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    shuffle,
    struct,
    to_json,
    when,
    xxhash64,
)

from tollwatch.llm.columns import explode_range, unwrap_rows
from tollwatch.operators.joins import join_skewed_groups
from tollwatch.operators.ordered import with_running_aggregates
from tollwatch.scratch import ScratchTable, materialize

# Estimated per-record overhead for the non-text columns and the bucket entry.
RECORD_BYTES = 128
COPIES_PER_BLOCK = 1024


def shuffle_into_shards(
    documents: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = 16 * 2**20
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard row counts differ by at most one. The order depends only on the rows, ``seed`` and
    ``bucket_bytes``, not on partitioning or retries. Each task needs memory for about eight
    buckets. Increase ``bucket_bytes`` for larger corpora to limit the number of tasks.

    Null ids and texts are shuffled like any others. Rows that share an id, even exact duplicates,
    are distributed independently. With fewer rows than shards, some shards are empty.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    num_rows, text_bytes = documents.selectExpr(
        "count(*)", "zeroifnull(sum(octet_length(text)))"
    ).first()
    num_buckets = max(
        shards, math.ceil((text_bytes + RECORD_BYTES * num_rows) / bucket_bytes)
    )
    records = _assign_shuffle_keys(documents, seed).select(
        pmod("draw", lit(num_buckets)).cast("int").alias("bucket"),
        struct("draw", "row").alias("record"),
    )
    bucket_sizes = materialize(records.groupBy("bucket").count())
    offset_agg = {"start": (F.sum, col("count"))}
    offsets = with_running_aggregates(
        bucket_sizes, [], ["bucket"], offset_agg, include_current=False
    )

    # Spark's shuffle function is Fisher-Yates, seeded with the given seed plus the partition id.
    # Bucket ids equal partition ids and each bucket is sorted first, so this is deterministic.
    sorted_records = array_sort(collect_list("record"), _compare_shuffle_keys)
    shuffled = (
        records.unionByName(offsets.drop("count"), allowMissingColumns=True)
        .repartitionById(num_buckets, col("bucket"))
        .groupBy("bucket")
        .agg(F.max("start").alias("start"), sorted_records.alias("records"))
        .select("start", shuffle("records", lit(seed * 2**32 % 2**62)).alias("records"))
        .select("start", posexplode("records").alias("place", "record"))
        .selectExpr("record.row", "start + place AS position")
    )
    shard_expr = f"(position * {shards} DIV {max(num_rows, 1)})"
    slot_expr = f"position - ({shard_expr} * {num_rows} + {shards - 1}) DIV {shards}"
    return unwrap_rows(
        shuffled, shard=expr(shard_expr).cast("int"), slot=expr(slot_expr)
    )


def write_shards(
    documents: DataFrame, path: str, shards: int, **options: int
) -> DataFrame:
    """Write the ``shuffle_into_shards`` output to the new directory ``path`` and read it back.

    Each shard is a ``shard=N`` partition with one Parquet file per bucket and rows in slot order.
    """
    sharded = shuffle_into_shards(documents, shards, **options)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return documents.sparkSession.read.schema(sharded.schema).parquet(path)


def _compare_shuffle_keys(left: Column, right: Column) -> Column:
    return when(left.draw < right.draw, -1).when(left.draw > right.draw, 1).otherwise(0)


def _assign_shuffle_keys(documents: DataFrame, seed: int) -> DataFrame:
    """Hash each ``row`` to a ``draw`` key: by id if unique, otherwise by content and copy index."""
    rows = documents.select("doc_id", struct("*").alias("row"))
    id_hash = xxhash64(lit(seed).cast("long"), "doc_id").alias("draw")
    duplicate_ids = ScratchTable(rows.groupBy("doc_id").count().where("count > 1"))
    if not duplicate_ids.count:
        return rows.select("row", id_hash)
    rows_with_counts = join_skewed_groups(rows, duplicate_ids, ["doc_id"], "left")
    # Count exact duplicates and regenerate them in blocks so no single task has to number them all.
    blocks = (
        rows_with_counts.where("count IS NOT NULL")
        .groupBy("row")
        .count()
        .withColumn("block", explode_range(ceil(col("count") / COPIES_PER_BLOCK)))
        .repartition(col("row").cast("string"), "block")
    )
    block_size = least(
        col("count") - col("block") * COPIES_PER_BLOCK, lit(COPIES_PER_BLOCK)
    )
    content_hash = xxhash64(lit(seed).cast("long"), to_json("row"), "block", "copy")
    copies = blocks.withColumn("copy", explode_range(block_size)).select(
        "row", content_hash
    )
    return rows_with_counts.where("count IS NULL").select("row", id_hash).union(copies)
