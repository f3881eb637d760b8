"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

No step enumerates all pairs in a bucket. Documents with identical shingle sets are first collapsed
into one node. Buckets with the same minimum node are merged into a neighbourhood, so a group of
near duplicates is verified about once rather than once per band. Neighbourhoods are split into
tiles of bounded size. Each tile returns a union-find forest, and these are merged across tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from tollwatch.llm import superminhash
from tollwatch.llm.buffers import (
    search_sorted_keys,
    matrix_to_arrow,
    split_batches,
    ragged_ranges,
    count_keys,
)
from tollwatch.llm.columns import (
    DOCUMENT_KEY,
    explode_range,
    fetch_texts,
    wrap_rows,
    select_keyed_texts,
    id_sort_key,
    top_k_frequency_threshold,
)
from tollwatch.llm.shipping import prepare_workers
from tollwatch.llm.union_find import DisjointSets, find_components_with_union_find
from tollwatch.operators.joins import join_skewed_groups
from tollwatch.schemas import LONG, record
from tollwatch.scratch import ScratchTable, materialize

# A text counts as at least this many bytes, which also bounds the number of texts in a tile.
MIN_WEIGHT = 1024
FREQUENT_SHINGLES = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two documents match if the Jaccard index of their sets of ``shingle_words``-word shingles is at
    least ``threshold``. Each LSH band has ``band_rows`` rows, and the number of bands is chosen so
    that a pair exactly at the threshold is missed with probability at most ``miss_rate``. A task
    verifies about ``tile_bytes`` of text at once, or twice that in a large group.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-5
    tile_bytes: int = 2 * 2**20

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Words are split on ASCII whitespace, and A-Z are lowercased. ``component_id`` is the lowest id
    in the row's connected component, and ``kept`` is true if that is the row's own id.

    A text shorter than a shingle has one shingle. A null or blank text has none and matches
    nothing. Rows that share an id are still compared by their own texts, and duplicate rows get the
    same result. A null id is chosen only if the component has no other ids.
    """
    sketches, groups = _find_groups(documents, similarity)
    component_id = when(isnull("keeper"), col("doc_id")).otherwise(col("keeper.doc_id"))
    return join_skewed_groups(
        sketches.drop("buckets"), groups, ["fingerprint"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by ``find_near_duplicates``.

    The row with the lowest id is kept. Ties are broken by text digest, then arbitrarily. Null and
    blank texts are never grouped, so they are all kept.
    """
    sketches, groups = _find_groups(documents, similarity)
    is_representative = expr("doc_id <=> keeper.doc_id AND digest = keeper.digest")
    row_counts = sketches.groupBy(*DOCUMENT_KEY, "fingerprint").count()
    duplicates = ScratchTable(
        join_skewed_groups(row_counts, groups, ["fingerprint"])
        .where(~is_representative | (col("count") > 1))
        .select(*DOCUMENT_KEY, is_representative.alias("is_keeper")),
        counting=col("is_keeper"),
    )
    rows = wrap_rows(documents)
    deduplicated = join_skewed_groups(rows, duplicates, DOCUMENT_KEY, "anti")
    if duplicates.count:
        # A second scan is needed only to restore one row for each duplicated representative.
        representatives = join_skewed_groups(
            rows, duplicates.rows.where("is_keeper"), DOCUMENT_KEY, "semi"
        )
        deduplicated = deduplicated.union(representatives.dropDuplicates(DOCUMENT_KEY))
    return deduplicated.select("row.*")


def _find_groups(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, ScratchTable]:
    """Return each row's sketch and the representative (``keeper``) per grouped ``fingerprint``."""
    prepare_workers(documents.sparkSession)
    texts = select_keyed_texts(documents)
    sketches = materialize(_compute_sketches(texts, similarity))
    nodes = materialize(
        sketches.where("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min(id_sort_key("size")).alias("first"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    members = _build_neighbourhoods(nodes, similarity)
    candidates = nodes.select("node", "first.digest").join(members.rows, "node", "semi")
    node_texts = ScratchTable(fetch_texts(candidates, texts).drop("digest"))

    # Assign each node to two tiles of its neighbourhood so that the tiles' forests connect.
    tile_ids = array_distinct(array(_assign_tile("tiles", 0), _assign_tile("tiles", 1)))
    tiles = members.rows.select(
        "pivot", "node", col("node").alias("component"), explode(tile_ids).alias("tile")
    )
    components = find_components_with_union_find(
        _verify(tiles, node_texts.rows, similarity)
    )
    if members.count:
        tiles = _build_remaining_tiles(
            members.rows, components, node_texts.rows, similarity
        )
        edges = _verify(tiles, node_texts.rows, similarity)
        components = find_components_with_union_find(components.union(edges))
    node_texts.drop()
    return sketches, ScratchTable(_select_representatives(nodes, components))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    n_bands = similarity.bands

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 2**19):
            sets = superminhash.build_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            signatures = superminhash.compute_signatures(
                sets, n_bands * similarity.band_rows
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": batch["digest"],
                    "size": pc.binary_length(batch["text"]).cast("int64"),
                    "n_shingles": sets.lengths,
                    "fingerprint": superminhash.compute_fingerprints(sets),
                    "buckets": matrix_to_arrow(
                        superminhash.compute_band_keys(signatures, n_bands)
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_partition,
        "doc_id long, digest binary, size long, n_shingles long, fingerprint binary,"
        " buckets array<long>",
    )


def _build_neighbourhoods(
    nodes: DataFrame, similarity: SimilarityConfig
) -> ScratchTable:
    """Group nodes into neighbourhoods, returning ``pivot``, ``node``, ``weight`` and ``tiles``.

    Nodes that share a bucket share a pivot. The pivot is at most two buckets away from each of its
    nodes, so weak similarities do not chain the corpus into one neighbourhood. The table's
    ``count`` is the number of rows in multi-tile neighbourhoods.
    """
    # Cap the weight so that any two texts fit in one tile, regardless of length.
    max_weight = lit(similarity.tile_bytes // 2)
    weight = least(greatest("first.size", lit(MIN_WEIGHT)), max_weight)
    entries = nodes.select(
        "node", weight.alias("weight"), explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("lowest"), count("*").alias("n")
    )
    collisions = join_skewed_groups(
        entries, buckets.where("n > 1").drop("n"), ["bucket"]
    )
    edges = materialize(collisions.select("lowest", "node", "weight").distinct())
    pivots = edges.groupBy("node").agg(F.min("lowest")).toDF("lowest", "pivot")
    members = (
        join_skewed_groups(edges, pivots, ["lowest"])
        .select("pivot", "node", "weight")
        .distinct()
    )
    n_tiles = ceil(F.sum("weight") / similarity.tile_bytes)
    sizes = members.groupBy("pivot").agg(n_tiles.alias("tiles"))
    return ScratchTable(
        join_skewed_groups(members, sizes, ["pivot"]), counting=col("tiles") > 1
    )


def _assign_tile(tiles: str, salt: int) -> Column:
    return pmod(xxhash64("node", lit(salt)), tiles)


def _verify(
    tiles: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between components in the same tile, verified on their full shingle sets."""

    def build_forest(tile: pa.Table) -> pa.Table:
        labels = tile["component"].to_numpy()
        union_find = DisjointSets(len(labels))
        distinct, first_indices, counts = np.unique(
            labels, return_index=True, return_counts=True
        )
        for label, first_index in zip(distinct[counts > 1], first_indices[counts > 1]):
            union_find.unite(first_index, np.flatnonzero(labels == label))
        sets = superminhash.build_shingle_sets(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        superminhash.union_similar_sets(sets, similarity.exact_threshold, union_find)
        roots = labels[union_find.find(first_indices)]
        return pa.table(
            {"node": distinct[distinct != roots], "root": roots[distinct != roots]}
        )

    tile_texts = tiles.join(node_texts, "node").select(
        "pivot", "tile", "component", "text"
    )
    return tile_texts.groupBy("pivot", "tile").applyInArrow(
        build_forest, "node long, root long"
    )


def _build_remaining_tiles(
    members: DataFrame,
    components: DataFrame,
    node_texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build tiles for the pairs still unverified in multi-tile neighbourhoods.

    Nodes are regrouped with ``_select_rare_shingles``, which loses no matches and separates texts
    that merely share a passage. Pairs within a group's largest component are already connected.
    Each node outside it is compared with every other node, on a grid with the outside nodes as rows
    and all nodes as columns.
    """
    multi_tile_nodes = (
        members.where("tiles > 1")
        .select("node", "weight")
        .distinct()
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    entries = materialize(
        _select_rare_shingles(
            materialize(node_texts.join(multi_tile_nodes, "node")), similarity
        )
    )
    shingle_stats = entries.groupBy("shingle").agg(
        F.min("component").alias("pivot"),
        F.max("component").alias("highest"),
        F.min("size").alias("smallest"),
    )
    numerator, denominator = similarity.exact_threshold.as_integer_ratio()
    candidates = materialize(
        join_skewed_groups(entries, shingle_stats.where("pivot < highest"), ["shingle"])
        .where(
            f"remaining * {denominator} >= (size + smallest - remaining) * {numerator}"
        )
        .select("pivot", "node", "weight", "component")
        .distinct()
    )
    weights = candidates.groupBy("pivot", "component").agg(
        F.sum("weight").alias("weight")
    )
    grids = weights.groupBy("pivot").agg(
        max_by("component", "weight").alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / similarity.tile_bytes).alias("rows"),
        ceil(F.sum("weight") / similarity.tile_bytes).alias("columns"),
    )
    grid_nodes = join_skewed_groups(candidates, grids.where("rows > 0"), ["pivot"])
    row_nodes = grid_nodes.where("component != largest").withColumns(
        {"row": _assign_tile("rows", 2), "column": explode_range("columns")}
    )
    column_nodes = grid_nodes.withColumns(
        {"row": explode_range("rows"), "column": _assign_tile("columns", 3)}
    )
    return row_nodes.union(column_nodes).withColumn(
        "tile", expr("`row` * columns + `column`")
    )


def _select_rare_shingles(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Explode each node's ``text`` into its rarest shingles, keeping the node's other columns.

    This is prefix filtering. The prefix has one more shingle than a matching text may lack, so the
    first shingle that two matching texts share is in both prefixes. Their overlap is then at most
    the number of shingles ``remaining`` from that position. Any consistent order gives the same
    matches, so only the ``FREQUENT_SHINGLES`` that repeat most within tasks are ranked by
    frequency. All others sort first, by hash.
    """
    width = similarity.shingle_words
    threshold = similarity.exact_threshold

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = (
            superminhash.build_shingle_sets(batch["text"], width)
            for batch in split_batches(batches)
        )
        for shingles, counts in count_keys(batch_sets.values for batch_sets in sets):
            yield pa.record_batch({"shingle": shingles, "uses": counts}).filter(
                counts > 1
            )

    partial_counts = nodes.select("text").mapInArrow(
        count_shingles, "shingle long, uses long"
    )
    totals = materialize(
        partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    )
    frequent = (
        totals.where(top_k_frequency_threshold(totals, FREQUENT_SHINGLES))
        .toArrow()
        .sort_by("shingle")
    )
    frequent_bc = nodes.sparkSession.sparkContext.broadcast(
        [np.asarray(c) for c in frequent.columns]
    )

    def select_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_shingles = frequent_bc.value[0]
        counts = np.append(frequent_bc.value[1], 0)
        for batch in split_batches(batches):
            sets = superminhash.build_shingle_sets(batch["text"], width)
            shingles = sets.values.view(np.int64)
            sizes = sets.lengths
            indices, is_frequent = search_sorted_keys(frequent_shingles, shingles)
            rarest_first = np.lexsort((counts[indices] * is_frequent, sets.owners()))
            max_missing = (
                sizes * (1 - threshold).numerator // (1 - threshold).denominator
            )
            prefix_positions = ragged_ranges(sets.offsets[:-1], max_missing + 1)
            row_indices = prefix_positions.owners()
            yield (
                batch.drop_columns("text")
                .take(row_indices)
                .append_column(
                    "shingle", shingles[rarest_first[prefix_positions.values]]
                )
                .append_column("size", sizes[row_indices])
                .append_column(
                    "remaining", sets.offsets[row_indices + 1] - prefix_positions.values
                )
            )

    schema = record(nodes.drop("text").schema, shingle=LONG, size=LONG, remaining=LONG)
    return nodes.mapInArrow(select_prefixes, schema)


def _select_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = nodes.join(components, "node", "left").select(
        "fingerprint",
        "first",
        "copies",
        coalesce("component", "node").alias("component"),
    )
    groups = labelled.groupBy("component").agg(
        F.min("first").alias("keeper"), F.sum("copies").alias("rows")
    )
    grouped_nodes = join_skewed_groups(
        labelled, groups.where("rows > 1"), ["component"]
    )
    return grouped_nodes.select("fingerprint", "keeper")
