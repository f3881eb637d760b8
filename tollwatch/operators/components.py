"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and a chain of n nodes takes about log n steps rather than n.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from tollwatch.operators.joins import join_skewed_groups
from tollwatch.scratch import ScratchTable


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``component``, the minimum node id in its connected component.

    ``edges`` must have two columns. Each component's minimum node is omitted from the result.
    """
    node_cols = edges.columns
    ordered = edges.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    links = ScratchTable(ordered.where("high != low").distinct())
    for step in cycle((_large_star, _small_star)):
        unconverged = ScratchTable(_find_unconverged_nodes(links.rows))
        if not unconverged.count:
            break
        previous = links
        links = ScratchTable(step(links.rows, unconverged).distinct())
        previous.drop()
        unconverged.drop()
    return links.rows.toDF("node", "component")


def _find_unconverged_nodes(links: DataFrame) -> DataFrame:
    """Return nodes that are neither a star's centre nor a leaf, with their minimum neighbour."""
    endpoints = links.select(explode(array("high", "low")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("lowest"), count("*").alias("degree")
    )
    return nodes.where("lowest < node AND degree > 1").drop("degree")


def _join_unconverged_nodes(
    links: DataFrame, end: str, unsettled: ScratchTable
) -> DataFrame:
    return join_skewed_groups(
        links.withColumn("node", col(end)), unsettled, ["node"], "left"
    )


def _large_star(links: DataFrame, unsettled: ScratchTable) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    return _join_unconverged_nodes(links, "low", unsettled).select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(links: DataFrame, unsettled: ScratchTable) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    high = when(col("low") != col("lowest"), col("low")).otherwise(col("high"))
    return _join_unconverged_nodes(links, "high", unsettled).select(
        high.alias("high"), coalesce("lowest", "low").alias("low")
    )
