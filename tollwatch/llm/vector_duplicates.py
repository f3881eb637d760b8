"""Find near-duplicate embeddings by range search in a robust-pruned proximity graph.

Identical vectors are first deduplicated into one node. Each node is indexed in its two nearest
cells, a graph is built per cell, and a node's neighbours are the union of its adjacency lists. Each
node then probes several cells; a task holds a cell's members and all merged edges between them.
Oversized cells are split into shards, and each query searches every shard.

Tasks never emit the matching pairs (links). Each pair is assigned to exactly one probe, which
verifies it and counts it for both endpoints. The task returns those counts and a union-find forest.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    expr,
    first,
    flatten,
    forall,
    greatest,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    when,
    xxhash64,
)

from tollwatch.llm.buffers import (
    Ragged,
    search_sorted_keys,
    matrix_from_arrow,
    lengths_to_offsets,
    ragged_ranges,
    to_unit_vectors,
)
from tollwatch.llm.columns import explode_range, hash_to_uniform
from tollwatch.llm.proximity_graph import BLOCK, ProximityGraph
from tollwatch.llm.shipping import prepare_workers
from tollwatch.llm.union_find import DisjointSets, find_components_with_union_find
from tollwatch.llm.vector_cells import nearest_cells
from tollwatch.operators.joins import join_skewed_groups
from tollwatch.scratch import ScratchTable, materialize

INDEXED_CELLS_PER_VECTOR = 2
FEW_CELLS = 64
# Approximate number of vector components in each broadcast block of audited vectors.
AUDIT_BLOCK_COMPONENTS = 2**21
_VECTOR_HASH_COLUMNS = ("draw", "check")
_VectorsByDimension = dict[int, tuple[np.ndarray, np.ndarray]]
log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VectorSearchConfig:
    """Search and index settings. ``threshold`` is the minimum cosine similarity for a link.

    Each graph has at most about ``shard_vectors`` nodes, with ``degree`` edges each. A query
    searches ``probes`` cells, or more if there are over ``FEW_CELLS``, with beam width ``beam``.
    Recall is then audited by brute force on a fraction ``audit_share`` of the vectors, with a
    minimum sample size of about ``audit_vectors``. While recall is below ``min_recall``, the search
    is retried with three times the probes and twice the beam width, up to ``attempts`` total runs.
    """

    threshold: float = 0.9
    shard_vectors: int = 2048
    degree: int = 16
    beam: int = 24
    probes: int = 4
    audit_vectors: int = 4096
    min_recall: float = 0.95
    attempts: int = 3
    audit_share: float = 0.02

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.probes < INDEXED_CELLS_PER_VECTOR:
            raise ValueError(
                f"threshold must be in (0, 1], and probes at least {INDEXED_CELLS_PER_VECTOR}"
            )

    @property
    def radius(self) -> float:
        """A relaxed similarity cutoff, so the search traverses vectors just below the threshold."""
        return self.threshold - (1 - self.threshold) / 2 - 1e-4

    def probes_among(self, num_cells: int) -> int:
        """Return the probe count for ``num_cells`` cells. Finer cells separate similar vectors more
        often, so scale by the cube root to keep the chance of finding a pair roughly constant.
        """
        return math.ceil(self.probes * max(math.cbrt(num_cells / FEW_CELLS), 1))


def find_duplicate_vectors(
    embeddings: DataFrame, config: VectorSearchConfig = VectorSearchConfig()
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    ``embeddings`` must have ``vec_id`` and ``embedding``. The result has one row per input row,
    with its ``vec_id`` and:

    - ``n_links``: the number of other rows found whose cosine similarity, in double precision,
      meets the threshold.
    - ``component_id``: the smallest id in the row's component.
    - ``kept``: whether ``component_id`` is the row's own id.
    - ``recall``: the audited recall, or null if the audit was partial and found no links.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked.
    Vectors of different dimensions are searched and audited separately. Rows that share an id are
    still compared by their own vectors, and duplicate rows link to each other. ``component_id`` is
    null only if every id in the component is null.
    """
    prepare_workers(embeddings.sparkSession)
    hashed = _with_vector_hashes(embeddings)
    nodes = ScratchTable(
        hashed.where("draw IS NOT NULL")
        .groupBy(*_VECTOR_HASH_COLUMNS)
        .agg(
            first("vector").alias("vector"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("lowest_id"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    dim_counts = ScratchTable(
        nodes.rows.groupBy(size("vector").alias("length")).count()
    )
    count_by_dim = dict(dim_counts.rows.collect())
    max_count = max(count_by_dim.values(), default=0)
    all_audited = config.audit_share >= 1 or max_count <= config.audit_vectors
    ground_truth = _audit_recall(nodes.rows, dim_counts, config)
    for _ in range(config.attempts):
        matches = materialize(_search_graphs(nodes.rows, count_by_dim, config))
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        recall = _recall(ground_truth, link_counts, all_audited)
        if recall is None:
            log.warning("recall is unmeasured: no audited vector has a link")
            break
        if recall >= config.min_recall:
            break
        log.warning("recall is only %.3f with %s", recall, config)
        config = replace(config, probes=3 * config.probes, beam=2 * config.beam)

    labelled = materialize(
        nodes.rows.drop("vector")
        .join(link_counts, "node", "left")
        .where("links > 0 OR copies > 1")
        .join(
            find_components_with_union_find(matches.select("node", "root")),
            "node",
            "left",
        )
        .withColumn("component", coalesce("component", "node"))
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("lowest_id").alias("component_id")
    )
    linked = join_skewed_groups(labelled, component_ids, ["component"])
    component = when(isnull("node"), col("vec_id")).otherwise(col("component_id"))
    return join_skewed_groups(
        hashed.drop("vector"), linked, _VECTOR_HASH_COLUMNS, "left"
    ).select(
        "vec_id",
        expr("zeroifnull(links) + zeroifnull(copies - 1)").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
        lit(recall).cast("double").alias("recall"),
    )


def _with_vector_hashes(embeddings: DataFrame) -> DataFrame:
    """Add two hash columns that identify each vector. Both are null for invalid vectors."""
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = is_finite & exists("vector", lambda x: x != 0)
    # Vectors are shuffled in their original type; tasks upcast them to double precision.
    rows = embeddings.select(
        col("vec_id").cast("long"), col("embedding").alias("vector")
    )
    hashes = {
        name: when(is_valid, xxhash64(lit(name), "vector"))
        for name in _VECTOR_HASH_COLUMNS
    }
    return rows.withColumns(hashes)


def _search_graphs(
    nodes: DataFrame, count_by_dim: dict[int, int], config: VectorSearchConfig
) -> DataFrame:
    """Return the ``links`` count and union-find ``root`` of each linked ``node``, per task."""
    cells_by_dim = {
        dim: math.ceil(2 * INDEXED_CELLS_PER_VECTOR * count / config.shard_vectors)
        for dim, count in count_by_dim.items()
    }
    probes = config.probes_among(max(cells_by_dim.values(), default=1))
    assigned = nearest_cells(nodes, cells_by_dim, probes, config.radius)
    padded = concat("cells", array_repeat(lit(-1).cast("long"), probes))
    assignments = assigned.select(
        "node",
        "draw",
        "vector",
        "copies",
        F.slice(padded, 1, probes).alias("route"),
        posexplode("cells").alias("choice", "cell"),
    )
    is_indexed = col("choice") < INDEXED_CELLS_PER_VECTOR
    cell_sizes = assignments.groupBy("cell").agg(
        ceil(count_if(is_indexed) / config.shard_vectors).alias("shards"),
        ceil(F.count("*") / (2 * config.shard_vectors)).alias("blocks"),
    )
    assignments = join_skewed_groups(
        assignments, cell_sizes.where("shards > 0"), ["cell"]
    )
    members = assignments.where(is_indexed).withColumn("shard", pmod("draw", "shards"))
    neighbours = (
        members.select("cell", "shard", "node", "draw", "vector")
        .groupBy("cell", "shard")
        .applyInArrow(
            lambda shard: _build_shard(shard, config), "node long, edges array<long>"
        )
        .groupBy("node")
        .agg(array_distinct(sort_array(flatten(collect_list("edges")))).alias("edges"))
    )
    graphs = members.join(neighbours, "node").withColumn(
        "block", explode_range("blocks")
    )
    queries = assignments.withColumns(
        {"shard": explode_range("shards"), "block": pmod("draw", "blocks")}
    )
    return (
        graphs.unionByName(queries, allowMissingColumns=True)
        .groupBy("cell", "shard", "block")
        .applyInArrow(
            lambda rows: _search_shard(rows, config), "node long, links long, root long"
        )
    )


def _build_shard(shard: pa.Table, config: VectorSearchConfig) -> pa.Table:
    shard = shard.sort_by("draw")
    nodes = shard["node"].to_numpy()
    vectors = to_unit_vectors(shard["vector"])
    edges = ProximityGraph.build(vectors, config.degree, config.beam).edges
    is_edge = edges < len(nodes)
    adjacency = Ragged(nodes[edges[is_edge]], lengths_to_offsets(is_edge.sum(axis=1)))
    return pa.table({"node": nodes, "edges": adjacency.to_arrow()})


def _search_shard(rows: pa.Table, config: VectorSearchConfig) -> pa.Table:
    nodes, first_row, node_indices = np.unique(
        rows["node"], return_index=True, return_inverse=True
    )
    is_member = np.asarray(pc.is_valid(rows["edges"]))
    members = node_indices[is_member]
    queries = node_indices[~is_member]
    vectors = to_unit_vectors(rows["vector"].take(first_row))
    probe_lists = matrix_from_arrow(rows["route"].take(first_row))
    copies = rows["copies"].to_numpy()[first_row]
    cell = rows["cell"][0].as_py()
    link_counts = np.zeros(len(nodes), np.int64)
    components = DisjointSets(len(nodes))
    if len(members):
        # Non-members and neighbours in other shards map to the sentinel index len(members).
        graph_index = np.full(len(nodes) + 1, len(members))
        graph_index[members] = np.arange(len(members))
        edges = graph_index[_build_adjacency_matrix(rows["edges"].drop_null(), nodes)]
        graph = ProximityGraph(vectors[members], edges)
        query_vectors = vectors[queries]
        results = graph.search_range(
            query_vectors, graph_index[queries], config.radius, config.beam
        )
        for row, reached in results:
            query, candidates = queries[row], members[reached]
            candidates = candidates[candidates != query]
            if len(candidates):
                candidates = candidates[
                    _is_pair_assigned_to_cell(query, candidates, probe_lists, cell)
                ]
                candidates = candidates[
                    vectors[candidates] @ vectors[query] >= config.threshold
                ]
                link_counts[query] += copies[candidates].sum()
                link_counts[candidates] += copies[query]
                components.unite(query, candidates)
    forest = pa.table(
        {"node": nodes, "links": link_counts, "root": nodes[components.roots()]}
    )
    return forest.filter(link_counts > 0)


def _build_adjacency_matrix(
    adjacency: pa.ChunkedArray, nodes: np.ndarray
) -> np.ndarray:
    """Convert adjacency lists to a matrix of indices into ``nodes``; -1 is padding or not found."""
    indices, present = search_sorted_keys(nodes, pc.list_flatten(adjacency).to_numpy())
    columns = ragged_ranges(0, pc.list_value_length(adjacency).to_numpy())
    matrix = np.full((len(adjacency), max(columns.lengths.max(), 1)), -1)
    matrix[columns.owners(), columns.values] = np.where(present, indices, -1)
    return matrix


def _is_pair_assigned_to_cell(
    query: int, candidates: np.ndarray, probe_lists: np.ndarray, cell: int
) -> np.ndarray:
    """Return a mask of the pairs that ``query`` should count in ``cell``.

    A pair is assigned to the earliest probe, by either node, of a cell that indexes the other.
    """

    def find_first_probe(probed: np.ndarray, targets: np.ndarray) -> np.ndarray:
        hits = (probed[:, :, None] == targets[:, None, :INDEXED_CELLS_PER_VECTOR]).any(
            axis=2
        ) & (probed >= 0)
        return np.where(hits.any(axis=1), hits.argmax(axis=1), probe_lists.shape[1])

    query_cells = probe_lists[query, None]
    forward = find_first_probe(query_cells, probe_lists[candidates])
    reverse = find_first_probe(probe_lists[candidates], query_cells)
    is_first = (forward < reverse) | (forward == reverse) & (query < candidates)
    return is_first & (probe_lists[query, forward] == cell)


def _audit_recall(
    nodes: DataFrame, dim_counts: ScratchTable, config: VectorSearchConfig
) -> DataFrame:
    """Run ``_count_exact_neighbours`` on a sample per vector dimension, with one scan per block."""
    fraction = greatest(lit(config.audit_share), config.audit_vectors / col("count"))
    with_counts = join_skewed_groups(
        nodes.withColumn("length", size("vector")), dim_counts, ["length"]
    )
    audited = with_counts.where(hash_to_uniform("draw") < fraction)
    num_elements = audited.agg(F.sum("length")).first()[0] or 1
    num_blocks = math.ceil(num_elements / AUDIT_BLOCK_COMPONENTS)
    block_counts = []
    for block in range(num_blocks):
        queries = audited.where(pmod("draw", lit(num_blocks)) == block).select(
            "node", "vector"
        )
        broadcast = nodes.sparkSession.sparkContext.broadcast(queries.toArrow())
        block_counts.append(
            materialize(_count_exact_neighbours(nodes, broadcast, config.threshold))
        )
        broadcast.destroy()
    return reduce(lambda rows, block_rows: rows.union(block_rows), block_counts)


def _count_exact_neighbours(
    nodes: DataFrame, audited: Broadcast, threshold: float
) -> DataFrame:
    """Count ``expected`` links and distinct ``neighbours`` for each audited node that has any."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids = audited.value["node"].to_numpy()
        queries = _group_by_dimension(audited.value["vector"])
        expected, neighbours = np.zeros((2, len(query_ids)), np.int64)
        for batch in batches:
            candidate_ids = batch["node"].to_numpy()
            copies = batch["copies"].to_numpy()
            for query, row in _find_similar_pairs(
                queries, _group_by_dimension(batch["vector"]), threshold
            ):
                is_other = (query_ids[query] != candidate_ids[row]).astype(np.int64)
                np.add.at(expected, query, copies[row] * is_other)
                np.add.at(neighbours, query, is_other)
        dims = np.asarray(pc.list_value_length(audited.value["vector"]), np.int64)
        totals = {
            "node": query_ids,
            "length": dims,
            "expected": expected,
            "neighbours": neighbours,
        }
        yield pa.record_batch(totals).filter(expected > 0)

    return (
        nodes.select("node", "vector", "copies")
        .mapInArrow(
            count_partition, "node long, length long, expected long, neighbours long"
        )
        .groupBy("node", "length")
        .agg(
            F.sum("expected").alias("expected"), F.sum("neighbours").alias("neighbours")
        )
    )


def _group_by_dimension(vectors: pa.Array | pa.ChunkedArray) -> _VectorsByDimension:
    """Map each vector dimension to its row indices and unit vectors."""
    dims = np.asarray(pc.list_value_length(vectors))
    indices = {dim: np.flatnonzero(dims == dim) for dim in np.unique(dims).tolist()}
    return {
        dim: (rows, to_unit_vectors(vectors.take(rows)))
        for dim, rows in indices.items()
    }


def _find_similar_pairs(
    queries_by_dim: _VectorsByDimension,
    candidates_by_dim: _VectorsByDimension,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs that meet ``threshold``, tile by tile to bound memory use."""
    for dim in queries_by_dim.keys() & candidates_by_dim.keys():
        (query_indices, queries), (indices, vectors) = (
            queries_by_dim[dim],
            candidates_by_dim[dim],
        )
        for top, left in product(
            range(0, len(queries), BLOCK), range(0, len(vectors), BLOCK)
        ):
            is_similar = (
                queries[top : top + BLOCK] @ vectors[left : left + BLOCK].T >= threshold
            )
            if is_similar.any():
                query, row = np.nonzero(is_similar)
                yield query_indices[top + query], indices[left + row]


def _recall(truth: DataFrame, counts: DataFrame, all_audited: bool) -> float | None:
    """Return the lowest micro-averaged (per link) or macro-averaged (per vector) recall of any bucket.

    Vectors are bucketed by dimension and neighbour count (1, 2-3, 4-7 and so on), so that dense
    clusters cannot mask missed pairs. Found links are already verified, so comparing counts is
    enough. An audit with no links gives 1.0 only if it covered every vector, and None otherwise.
    """
    recall_exprs = (
        "sum(zeroifnull(links)) / sum(expected), avg(zeroifnull(links) / expected)"
    )
    buckets = truth.join(counts, "node", "left").groupBy(
        "length", length(F.bin("neighbours"))
    )
    worst = (
        buckets.agg(expr(f"least({recall_exprs}, 1D) AS recall"))
        .agg(F.min("recall"))
        .first()[0]
    )
    return 1.0 if worst is None and all_audited else worst
