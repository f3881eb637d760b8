import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count_distinct

from tests.llm.support import (
    create_corpus_df,
    sort_rows,
    compute_component_ids,
    split_words,
    generate_text,
    run_duckdb_query,
    collect_sorted_tuples,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, get_sample_dir
from tollwatch.llm import expected, near_duplicates, plans, superminhash, union_find
from tollwatch.llm.buffers import GOLDEN_RATIO_64, Ragged, mix64, lengths_to_offsets
from tollwatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")
LONG_TEXT_WORDS = words(60_000, seed=1)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Two words"),
    (5, "two\x0bWORDS\n"),
    (6, "Élan vital"),
    (7, "élan vital"),
    (8, generate_text(40, 2)),
    (8, generate_text(40, 2)),
    (8, generate_text(40, 3)),
    (9, generate_text(40, 3)),
    (None, generate_text(40, 3)),
    (None, generate_text(40, 4)),
    (None, generate_text(40, 4)),
    (-10, " ".join(LONG_TEXT_WORDS)),
    (11, " ".join(LONG_TEXT_WORDS[:100] + ["changed"] + LONG_TEXT_WORDS[101:])),
    (12, " ".join(LONG_TEXT_WORDS[:30_000] + words(30_000, seed=5))),
]


def shingles(text: str | None) -> set[tuple]:
    tokens = split_words(text)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens}


def brute_force_near_duplicates(
    rows: list[tuple], threshold_pct: int = 80
) -> list[tuple]:
    ids = [row[0] for row in rows]
    sets = [shingles(row[1]) for row in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    component_ids = compute_component_ids(ids, edges)
    return sort_rows(
        (doc_id, len(doc_shingles), component_id, doc_id == component_id)
        for doc_id, doc_shingles, component_id in zip(ids, sets, component_ids)
    )


def to_ragged(sets: list[np.ndarray]) -> Ragged:
    return Ragged(
        np.concatenate(sets), lengths_to_offsets([len(members) for members in sets])
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aAbé\0 \n\x0c\x1c", max_size=40), min_size=1, max_size=6
    )
)
def test_hashed_shingles_preserve_intersection_sizes(texts):
    hashed = superminhash.build_shingle_sets(pa.array(texts, pa.string()), 5)
    hashed_sets = [set(part) for part in np.split(hashed.values, hashed.offsets[1:-1])]
    exact_sets = [shingles(text) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in exact_sets for b in exact_sets
    ]


def test_early_stopping_matches_full_permutation_signature():
    length, rng = 24, np.random.default_rng(0)
    sets = [rng.integers(2**63, size=size, dtype=np.uint64) for size in (1, 3, 20, 300)]
    salts = np.arange(1, length + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    for members, signature in zip(
        sets, superminhash.compute_signatures(to_ragged(sets), length)
    ):
        min_hashes = [2**64] * length
        for element in members:
            slots = list(range(length))
            for rank, hash_value in enumerate(mix64(element + salts).tolist()):
                swap_index = rank + ((hash_value >> 32) * (length - rank) >> 32)
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                min_hashes[slots[rank]] = min(
                    min_hashes[slots[rank]], rank << 32 | hash_value % 2**32
                )
        assert signature.tolist() == min_hashes


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(1).integers(
        2**63, size=(2000, 60), dtype=np.uint64
    )
    left = superminhash.compute_signatures(to_ragged(list(elements[:, :45])), 128)
    right = superminhash.compute_signatures(to_ragged(list(elements[:, 15:])), 128)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


def test_union_find_merges_components_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(union_find, "LINKS_PER_TASK", 100)
    edges = np.random.default_rng(0).integers(500, size=(350, 2)).tolist()
    components_df = union_find.find_components_with_union_find(
        spark.createDataFrame(edges, "a long, b long")
    )
    expected_components = enumerate(compute_component_ids(list(range(500)), edges))
    assert collect_sorted_tuples(components_df, "node", "component") == [
        (node, root) for node, root in expected_components if node != root
    ]


def test_edge_cases_and_threshold_boundary_match_brute_force(spark):
    base = [f"w{i}" for i in range(104)]
    boundary_rows = [
        (20, " ".join(base)),
        (21, " ".join(base[:84])),
        (22, " ".join(base[21:])),
    ]
    rows = EDGE_CASE_ROWS + boundary_rows
    actual = collect_sorted_tuples(
        find_near_duplicates(with_conflicting_columns(create_corpus_df(spark, rows))),
        *COLUMNS,
    )
    assert actual == brute_force_near_duplicates(rows)
    assert {
        (21, 80, 20, False),
        (22, 79, 22, True),
        (5, 1, 4, False),
        (7, 1, 7, True),
    } <= {*actual}


def test_groups_spanning_many_tiles_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    base = words(120, seed=6)
    passage = words(90, seed=7)
    texts = []
    for i in range(90):
        variant = list(base)
        for position in rng.sample(range(120), rng.choice([1, 2, 3, 4])):
            variant[position] = f"edit{i}"
        # A heavily edited variant often matches only its paired near-duplicate.
        texts += [variant, [*variant, "twin"]]
    texts += [passage + words(20, seed) for seed in range(100, 160)]
    rows = [
        (doc_id, " ".join(text))
        for doc_id, text in zip(rng.sample(range(999), 240), texts)
    ]
    result_df = find_near_duplicates(
        create_corpus_df(spark, rows), SimilarityConfig(tile_bytes=16_384)
    )
    assert collect_sorted_tuples(result_df, *COLUMNS) == brute_force_near_duplicates(
        rows
    )


def test_candidates_sharing_only_a_passage_are_verified_in_one_pass(spark, monkeypatch):
    passage = words(90, seed=7)
    original_verify = near_duplicates._verify
    group_sizes_by_pass = []
    texts = [" ".join(passage + words(40, seed)) for seed in range(100, 200)]
    rows = list(enumerate(texts + [f"{text} twin" for text in texts]))

    def verify_spy(tiles_df, *args):
        group_sizes_by_pass.append(
            tiles_df.groupBy("pivot")
            .agg(count_distinct("node"))
            .toArrow()[1]
            .to_pylist()
        )
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    result_df = find_near_duplicates(
        create_corpus_df(spark, rows), SimilarityConfig(tile_bytes=16_384)
    )
    assert collect_sorted_tuples(result_df, *COLUMNS) == brute_force_near_duplicates(
        rows
    )
    # The second pass only verifies near-duplicate pairs that did not share a tile.
    assert max(group_sizes_by_pass[0]) > 100 and set(group_sizes_by_pass[1]) <= {2}


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, [*EDGE_CASE_ROWS, (2, "")])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_ids = [-10, 1, 2, 2, 3, 4, 6, 7, 8, 8, 12, None]
    assert collect_sorted_tuples(deduped_df, "doc_id", "row") == [
        (doc_id, "mine") for doc_id in expected_ids
    ]


def test_plan_matches_reference_sql(spark):
    data_dir = get_sample_dir("sf0.01")
    result = plans.near_duplicate_groups(spark, data_dir).toArrow()
    assert_same_rows(result, run_duckdb_query(data_dir, expected.NEAR_DUPLICATE_GROUPS))
    assert False in result["kept"].to_pylist()
