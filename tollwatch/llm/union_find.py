"""Partition-local union-find, which reduces an edge list to one edge per node."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tollwatch.llm.shipping import prepare_workers
from tollwatch.operators.components import connected_components
from tollwatch.scratch import ScratchTable

LINKS_PER_TASK = 500_000


class DisjointSets:
    """Union-find over the items 0 to ``size - 1``. Each set's root is its smallest item."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def find(self, items: np.ndarray) -> np.ndarray:
        """Return the root of each item, using path halving followed by path compression."""
        parent = self._parent
        roots = parent[items]
        while ((ancestors := parent[roots]) != roots).any():
            parent[roots] = parent[ancestors]
            roots = parent[roots]
        parent[items] = roots
        return roots

    def unite(self, item: int, others: np.ndarray) -> None:
        roots = self.find(np.append(others, item))
        self._parent[roots] = roots.min()

    def unite_pairs(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = np.sort([self.find(left), self.find(right)], axis=0)
            np.minimum.at(self._parent, right, left)
            left, right = left[left != right], right[left != right]

    def roots(self) -> np.ndarray:
        return self.find(np.arange(len(self._parent)))


def find_components_with_union_find(links: DataFrame) -> DataFrame:
    """Compute ``connected_components`` for two integer columns in fewer iterations.

    Each task first reduces about ``LINKS_PER_TASK`` edges to star graphs, so the shuffle stages
    only have to merge components that span partitions.
    """

    def reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.hstack(
            [np.empty((2, 0), np.int64), *(np.stack(b.columns) for b in batches)]
        )
        nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
        components = DisjointSets(len(nodes))
        components.unite_pairs(*node_indices.reshape(edges.shape))
        yield pa.record_batch({"node": nodes, "root": nodes[components.roots()]})

    prepare_workers(links.sparkSession)
    table = ScratchTable(links)
    partitioned = table.rows.repartition(table.count // LINKS_PER_TASK + 1)
    return connected_components(
        partitioned.mapInArrow(reduce_to_stars, "node long, root long")
    )
