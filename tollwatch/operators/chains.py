"""Parallel traversal of pointer chains using pointer doubling."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull

from tollwatch.scratch import ScratchTable


def find_reachable_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes marked ``reached`` and all nodes reachable from them.

    Each node has a unique ``node`` id and a ``next`` id, which may be null or dangling but must
    not form a cycle. Other columns are preserved. Each iteration doubles the pointer distance and
    drops unreached nodes with no incoming pointer. A chain of n nodes takes about log n iterations.
    """
    is_pending = ~col("reached")
    is_resolved = col("reached") & isnull("next")
    table = ScratchTable(nodes, counting=is_pending)
    resolved_dfs = []
    while table.count:
        resolved_dfs.append(table.rows.where(is_resolved))
        table = ScratchTable(
            _double_pointers(table.rows.where(~is_resolved)), counting=is_pending
        )
    return reduce(DataFrame.unionByName, resolved_dfs, table.rows).drop(
        "node", "next", "reached"
    )


def _double_pointers(nodes: DataFrame) -> DataFrame:
    incoming = nodes.groupBy(col("next").alias("node")).agg(
        F.max("reached").alias("arrived")
    )
    targets = nodes.where("NOT reached").selectExpr(
        "node AS next", "next AS after_next"
    )
    return (
        nodes.join(incoming, "node", "left")
        .where("reached OR arrived IS NOT NULL")
        # Replace null pointers with the node's own id to avoid skew on a null join key.
        .withColumn("next", coalesce("next", "node"))
        .join(targets, "next", "left")
        .withColumns({"next": col("after_next"), "reached": expr("reached OR arrived")})
        .select(*nodes.columns)
    )
