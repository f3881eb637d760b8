"""Partition vectors into cells using hierarchical spherical k-means.

Each cell is clustered in its own task from a sample of about ``SAMPLE_VECTORS`` vectors, so no
machine holds all centroids. The cost of assigning a vector is logarithmic in the number of cells.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    struct,
)

from tollwatch.llm.buffers import matrix_to_arrow, to_unit_vectors
from tollwatch.llm.columns import explode_range, hash_to_uniform
from tollwatch.operators.joins import join_skewed_groups
from tollwatch.scratch import ScratchTable, materialize

MAX_BRANCHES = 256
SAMPLE_VECTORS = 8192
VECTORS_PER_TASK = 8192
KMEANS_ITERATIONS = 8


def nearest_cells(
    nodes: DataFrame, cells_by_dim: dict[int, int], probes: int, merge_threshold: float
) -> DataFrame:
    """Add a ``cells`` column with up to ``probes`` cells nearest to ``vector``, nearest first.

    ``nodes`` must have a unique ``node``, a random ``draw`` and a non-zero ``vector``. Each vector
    dimension gets its own tree with about ``cells_by_dim[dim]`` cells. Two clusters are merged if
    the mean cosine similarity between their vectors reaches ``merge_threshold``, because splitting
    a dense group of near-duplicates across many cells would lose links.
    """
    levels = max(
        math.ceil(math.log(max(cells_by_dim.values(), default=1), MAX_BRANCHES)), 1
    )
    branches = {
        dim: math.ceil(count ** (1 / levels)) for dim, count in cells_by_dim.items()
    }
    assigned = nodes.withColumn("cells", array(size("vector").cast("long")))
    for _ in range(levels):
        assignments = assigned.select(
            "node", "draw", "vector", explode("cells").alias("cell")
        )
        candidates = _split_cells(assignments, branches, probes, merge_threshold)
        ranked = sort_array(collect_list(struct("cosine", "cell")), asc=False)
        nearest = candidates.groupBy("node").agg(
            F.slice(ranked["cell"], 1, probes).alias("cells")
        )
        assigned = materialize(nodes.join(nearest, "node"))
    return assigned


def _split_cells(
    assignments: DataFrame,
    branches: dict[int, int],
    probes: int,
    merge_threshold: float,
) -> DataFrame:
    """Split each cell and return each vector's nearest child cells with their ``cosine``."""

    def fit_centroids(sample: pa.Table) -> pa.Table:
        vectors = to_unit_vectors(sample.sort_by("draw")["vector"])
        centroids = _fit_kmeans(vectors, branches[vectors.shape[1]], merge_threshold)
        parent = np.full(len(centroids), sample["cell"][0].as_py())
        child = parent * (MAX_BRANCHES + 1) + np.arange(len(centroids))
        return pa.table(
            {"cell": parent, "node": child, "vector": matrix_to_arrow(centroids)}
        )

    def find_nearest_children(rows: pa.Table) -> pa.Table:
        is_child = np.asarray(rows["is_child"])
        children = rows.filter(is_child).sort_by("node")
        queries = rows.filter(~is_child)
        vectors = to_unit_vectors(rows["vector"])
        cosines = vectors[~is_child] @ to_unit_vectors(children["vector"]).T
        nearest = np.argsort(-cosines, axis=1)[:, :probes]
        return pa.table(
            {
                "node": np.repeat(queries["node"].to_numpy(), nearest.shape[1]),
                "cell": children["node"].to_numpy()[nearest].ravel(),
                "cosine": np.take_along_axis(cosines, nearest, axis=1).ravel(),
            }
        )

    cell_sizes = ScratchTable(assignments.groupBy("cell").count())
    with_sizes = join_skewed_groups(assignments, cell_sizes, ["cell"])
    centroids = (
        with_sizes.where(
            hash_to_uniform("draw", "cell") * col("count") < SAMPLE_VECTORS
        )
        .groupBy("cell")
        .applyInArrow(fit_centroids, "cell long, node long, vector array<double>")
    )
    num_blocks = ceil(col("count") / VECTORS_PER_TASK)
    columns = ("cell", "node", "vector")
    # Every block needs all of its cell's centroids. Repartition to replicate them in parallel.
    repartitioned = centroids.repartition(
        assignments.sparkSession.sparkContext.defaultParallelism, "node"
    )
    children = join_skewed_groups(repartitioned, cell_sizes, ["cell"])
    return (
        with_sizes.select(*columns, pmod("draw", num_blocks), lit(False))
        .union(children.select(*columns, explode_range(num_blocks), lit(True)))
        .toDF(*columns, "block", "is_child")
        .groupBy("cell", "block")
        .applyInArrow(find_nearest_children, "node long, cell long, cosine double")
    )


def _fit_kmeans(vectors: np.ndarray, count: int, merge_threshold: float) -> np.ndarray:
    """Fit up to ``count`` unit-length centroids. ``vectors`` must be in random order."""
    centroids = vectors[:count]
    for _ in range(KMEANS_ITERATIONS):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        members = nearest == np.unique(nearest)[:, None]
        means = members @ vectors / members.sum(axis=1, keepdims=True)
        means = means[~np.tril(means @ means.T >= merge_threshold, -1).any(axis=1)]
        centroids = means / np.maximum(
            np.linalg.norm(means, axis=1, keepdims=True), 1e-12
        )
    return centroids
