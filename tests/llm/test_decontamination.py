import random
import re

from tests.llm.support import (
    BENCHMARK_ITEM_SCHEMA,
    create_corpus_df,
    sort_rows,
    generate_text,
    uses_python_udf,
    run_duckdb_query,
    collect_sorted_tuples,
    with_conflicting_columns,
    words,
)
from tests.support import get_sample_dir
from tollwatch.llm import expected, plans
from tollwatch.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_contamination,
)

COLUMNS = ("doc_id", "contaminated", "item_ids", "containment")
QUESTION = "Which river runs past the old mill at Harrowgate, and why?"


def shingles(text: str | None) -> set[tuple]:
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)}


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_shingles = [
        (item_id, ngrams) for item_id, text in items if (ngrams := shingles(text))
    ]
    result = []
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        scores = [
            (len(ngrams & doc_shingles) / len(ngrams), item_id)
            for item_id, ngrams in item_shingles
        ]
        matched_ids = {item_id for containment, item_id in scores if containment >= 0.8}
        max_containment = (
            max(containment for containment, _ in scores) if matched_ids else 0.0
        )
        result.append(
            (doc_id, bool(matched_ids), sorted(matched_ids - {None}), max_containment)
        )
    return sort_rows(result)


def test_signature_length_grows_with_partition_size_up_to_limit():
    sizes = (1, 7, 15, 31, 63, 127, 10**6)
    assert [ContainmentConfig().signature_length(size, 2) for size in sizes] == [
        2,
        3,
        5,
        8,
        14,
        16,
        16,
    ]
    assert [
        ContainmentConfig().signature_length(63, hits) for hits in (1, 2, 3, 4)
    ] == [13, 14, 15, 16]


def test_partial_overlaps_match_brute_force_across_item_sizes(spark, as_if_large):
    rng = random.Random(0)
    items = [words(size, seed=size) for size in (5, 6, 9, 14, 24, 40, 69, 154, 504)]
    texts = []
    for item in 12 * items:
        length = 4 + round((len(item) - 4) * rng.choice([0.7, 0.79, 0.8, 0.81, 1]))
        start = rng.randint(0, len(item) - length)
        prefix = words(rng.choice([0, 100, 300, 300, 5000]), len(texts) + 1000)
        texts.append(prefix + item[start : start + length] + ["end"])
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    benchmark = [(item_id, " ".join(item)) for item_id, item in enumerate(items)]
    contamination_df = find_contamination(
        create_corpus_df(spark, rows),
        create_corpus_df(spark, benchmark, BENCHMARK_ITEM_SCHEMA),
    )
    actual = collect_sorted_tuples(contamination_df, *COLUMNS)
    assert actual == brute_force_contamination(rows, benchmark)
    assert {row[3] for row in actual} > {0.0, 0.8, 1.0}


def test_decontamination_handles_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, QUESTION.upper().replace(" ", " -\n")),
        (4, generate_text(40, 1)),
        (5, generate_text(200_000, 2) + " " + QUESTION),
        (None, generate_text(30, 3)),
        *2 * [(6, QUESTION), (7, generate_text(9, 4))],
    ]
    items = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (None, generate_text(30, 3)),
        (9, QUESTION),
    ]
    items += 2 * [(8, QUESTION)]
    docs_df = with_conflicting_columns(create_corpus_df(spark, rows))
    benchmark_df = with_conflicting_columns(
        create_corpus_df(spark, items, BENCHMARK_ITEM_SCHEMA)
    )
    assert collect_sorted_tuples(
        find_contamination(docs_df, benchmark_df), *COLUMNS
    ) == brute_force_contamination(rows, items)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and not uses_python_udf(clean_df)
    assert collect_sorted_tuples(clean_df, "doc_id", "containment") == [
        (n, "mine") for n in (1, 2, 3, 4, 7, 7)
    ]


def test_empty_benchmark_keeps_all_documents(spark):
    assert (
        drop_contaminated(
            create_corpus_df(spark, [(1, QUESTION)]),
            create_corpus_df(spark, [], BENCHMARK_ITEM_SCHEMA),
        ).count()
        == 1
    )


def test_plan_matches_reference_sql(spark):
    data_dir = get_sample_dir("sf0.01")
    actual = collect_sorted_tuples(plans.benchmark_leaks(spark, data_dir), *COLUMNS)
    expected_rows = run_duckdb_query(data_dir, expected.BENCHMARK_LEAKS).to_pylist()
    assert actual == sort_rows(tuple(row.values()) for row in expected_rows)
    assert any(row[1] for row in actual)
