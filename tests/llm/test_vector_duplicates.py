import math

import numpy as np
import pytest

from tests.llm.support import (
    EMBEDDING_SCHEMA,
    create_corpus_df,
    sort_rows,
    compute_component_ids,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tollwatch.llm import vector_cells, vector_duplicates
from tollwatch.llm.proximity_graph import ProximityGraph
from tollwatch.llm.vector_duplicates import VectorSearchConfig, find_duplicate_vectors

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_test_vectors(pairs: int, crowd: int, alone: int) -> np.ndarray:
    """Generate a shuffled mix of near-threshold pairs, a near-duplicate cluster and singletons."""
    rng = np.random.default_rng(0)
    centres = normalize_vectors(rng.normal(size=(pairs + alone + 1, 32)))
    neighbours = centres[:pairs] + rng.normal(0, 0.075, (pairs, 32))
    near_duplicates = centres[-1] + rng.normal(0, 0.03, (crowd, 32))
    return rng.permutation(
        normalize_vectors(np.vstack([centres, neighbours, near_duplicates]))
    )


def brute_force_vector_duplicates(vectors: np.ndarray) -> list[tuple]:
    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    component_ids = compute_component_ids(
        list(range(len(vectors))), np.argwhere(adjacency)
    )
    return [
        (vec_id, adjacency[vec_id].sum(), component_id, vec_id == component_id)
        for vec_id, component_id in enumerate(component_ids)
    ]


def test_range_search_from_medoid_finds_pairs_and_clusters_larger_than_beam_width():
    vectors = generate_test_vectors(pairs=300, crowd=200, alone=200)
    indexed, queries = vectors[:700], vectors[700:]
    graph = ProximityGraph.build(indexed, degree=16, beam=24)
    no_entry_points = np.full(len(queries), len(indexed))
    actual = dict(graph.search_range(queries, no_entry_points, radius=0.85, beam=24))
    expected = [np.flatnonzero(row >= 0.85).tolist() for row in queries @ indexed.T]
    is_exact_match = [
        sorted(actual.get(i, [])) == neighbours
        for i, neighbours in enumerate(expected)
        if neighbours
    ]
    assert np.mean(is_exact_match) > 0.97 and max(map(len, actual.values())) > 100


def test_handles_edge_case_vectors(spark):
    def make_vector(cosine: float) -> list[float]:
        return [cosine, 0.0, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 0.0],
        [1.0, math.nan, 0.0],
        [math.inf] * 3,
    ]
    cases = [
        (20 + n, vector, 0, 20 + n) for n, vector in enumerate(2 * invalid_vectors)
    ] + [
        (3, [1.0, 0.0, 0.0], 4, 1),
        (3, [1.0, 0.0, 0.0], 4, 1),
        (1, [1e300, 0.0, 0.0], 4, 1),
        (None, [1e-320, 0.0, 0.0], 4, 1),
        (5, make_vector(0.9 + 1e-12), 5, 1),
        (6, make_vector(0.9 - 1e-12), 1, 1),
        (3, [-1.0, 0.0, 0.0], 0, 3),
        (None, [0.0, 1.0, 0.0], 0, None),
        (7, [1.0], 1, 7),
        (8, [1.0], 1, 7),
        (9, [1.0, 0.0], 0, 9),
    ]
    embeddings_df = with_conflicting_columns(
        create_corpus_df(spark, [case[:2] for case in cases], EMBEDDING_SCHEMA)
    )
    assert collect_sorted_tuples(
        find_duplicate_vectors(embeddings_df), *COLUMNS, "recall"
    ) == sort_rows(
        (vec_id, n_links, component_id, vec_id == component_id, 1.0)
        for vec_id, _, n_links, component_id in cases
    )


def test_clusters_spanning_multiple_shards_match_brute_force(spark, as_if_large):
    vectors = generate_test_vectors(pairs=150, crowd=300, alone=200)
    embeddings_df = create_corpus_df(
        spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA
    )
    result_df = find_duplicate_vectors(
        embeddings_df, VectorSearchConfig(shard_vectors=200)
    )
    assert collect_sorted_tuples(result_df, *COLUMNS) == brute_force_vector_duplicates(
        vectors
    )


def test_low_audit_recall_triggers_wider_search(spark, monkeypatch, caplog):
    monkeypatch.setattr(vector_cells, "MAX_BRANCHES", 8)
    vectors = generate_test_vectors(pairs=400, crowd=0, alone=0)
    narrow_config = VectorSearchConfig(
        shard_vectors=64, degree=4, beam=3, probes=2, min_recall=0.9
    )
    result_df = find_duplicate_vectors(
        create_corpus_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA),
        narrow_config,
    )
    _, link_counts, recall = np.array(
        collect_sorted_tuples(result_df, "vec_id", "n_links", "recall")
    ).T
    expected_counts = np.array(
        [row[1] for row in brute_force_vector_duplicates(vectors)]
    )
    assert "recall is only" in caplog.text and (link_counts <= expected_counts).all()
    assert (
        math.isclose(recall[0], link_counts.sum() / expected_counts.sum())
        and recall[0] >= 0.9
    )


def test_near_threshold_pairs_share_a_cell_in_large_index(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centres = normalize_vectors(rng.normal(size=(1500, 64)))
    noise = rng.normal(size=(1500, 64))
    orthogonal = normalize_vectors(
        noise - centres * (noise * centres).sum(axis=1, keepdims=True)
    )
    neighbours = 0.901 * centres + math.sqrt(1 - 0.901**2) * orthogonal
    vectors = np.vstack([centres, neighbours, rng.normal(size=(21_000, 64))])
    cells_by_id = {}

    def capture_cells_and_abort(*args):
        cells_by_id.update(
            collect_sorted_tuples(
                vector_cells.nearest_cells(*args), "lowest_id", "cells"
            )
        )
        raise InterruptedError

    monkeypatch.setattr(vector_duplicates, "nearest_cells", capture_cells_and_abort)
    embeddings_df = create_corpus_df(
        spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA
    )
    with pytest.raises(InterruptedError):
        find_duplicate_vectors(embeddings_df, VectorSearchConfig(shard_vectors=96))

    def probes_target_cell(query_id: int, target_id: int) -> bool:
        return bool(
            set(cells_by_id[query_id])
            & set(cells_by_id[target_id][: vector_duplicates.INDEXED_CELLS_PER_VECTOR])
        )

    assert (
        np.mean(
            [
                probes_target_cell(n, n + 1500) or probes_target_cell(n + 1500, n)
                for n in range(1500)
            ]
        )
        > 0.98
    )


def test_audit_sample_scales_with_table_size_and_is_exact_across_blocks(
    spark, monkeypatch
):
    audits = []
    original_recall = vector_duplicates._recall

    def recall_spy(ground_truth_df, *args, **kwargs):
        audits.append(collect_sorted_tuples(ground_truth_df, "expected"))
        return original_recall(ground_truth_df, *args, **kwargs)

    monkeypatch.setattr(vector_duplicates, "_recall", recall_spy)
    monkeypatch.setattr(
        vector_duplicates, "AUDIT_BLOCK_COMPONENTS", 1000, raising=False
    )
    centres = np.random.default_rng(2).normal(size=(1000, 32))
    vectors = np.vstack([centres, centres + 0.01])
    embeddings_df = create_corpus_df(
        spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA
    )
    find_duplicate_vectors(embeddings_df, VectorSearchConfig(audit_vectors=4))
    assert 20 < len(audits[0]) < 60 and set(audits[0]) == {(1,)}


def test_large_cluster_does_not_inflate_recall(spark):
    vectors = generate_test_vectors(pairs=100, crowd=600, alone=500)
    narrow_config = VectorSearchConfig(shard_vectors=200, probes=2, attempts=1)
    result_df = find_duplicate_vectors(
        create_corpus_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA),
        narrow_config,
    )
    _, link_counts, recall = np.array(
        collect_sorted_tuples(result_df, "vec_id", "n_links", "recall")
    ).T
    in_pair = np.array([row[1] == 1 for row in brute_force_vector_duplicates(vectors)])
    assert recall[0] <= link_counts[in_pair].mean() < 1


def test_recall_is_null_without_links_unless_audit_covers_all_vectors(spark):
    embeddings_df = create_corpus_df(
        spark,
        enumerate(generate_test_vectors(0, 0, alone=200).tolist()),
        EMBEDDING_SCHEMA,
    )
    for audit_vectors, expected_recall in ((20, None), (201, 1.0)):
        result_df = find_duplicate_vectors(
            embeddings_df, VectorSearchConfig(audit_vectors=audit_vectors)
        )
        assert (
            set(collect_sorted_tuples(result_df, "recall")) == {(expected_recall,)}
            and ("recall", "double") in result_df.dtypes
        )


def test_links_only_vectors_of_same_dimension(spark):
    common_vectors = generate_test_vectors(pairs=60, crowd=0, alone=80)
    rare_vectors = generate_test_vectors(pairs=20, crowd=10, alone=5)
    rows, expected = [], []
    for vectors in (
        common_vectors,
        normalize_vectors(rare_vectors[:, :24]),
        normalize_vectors(np.ones((2, 5))),
    ):
        id_offset = len(rows)
        rows += enumerate(vectors.tolist(), id_offset)
        for vec_id, n_links, component_id, is_kept in brute_force_vector_duplicates(
            vectors
        ):
            expected.append(
                (id_offset + vec_id, n_links, id_offset + component_id, is_kept)
            )
    result_df = find_duplicate_vectors(
        create_corpus_df(spark, rows, EMBEDDING_SCHEMA),
        VectorSearchConfig(shard_vectors=200),
    )
    assert collect_sorted_tuples(result_df, *COLUMNS, "recall") == [
        (*row, 1.0) for row in expected
    ]
