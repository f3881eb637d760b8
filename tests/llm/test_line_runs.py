import os
import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    create_corpus_df,
    sort_rows,
    uses_python_udf,
    collect_sorted_tuples,
    with_conflicting_columns,
    write_corpus,
)
from tollwatch.llm import plans
from tollwatch.llm.line_runs import delete_repeated_runs, find_repeated_runs
from tollwatch.llm.suffix_array import build_suffix_array

NOTICE = "This notice is long enough to count as a repeated run by itself."


def brute_force_line_dedup(
    documents: list[list[str]], min_lines: int, min_chars: int
) -> list[str]:
    seen, cleaned = set(), []
    for lines in documents:
        deleted = set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                if run in seen and (
                    len(run) >= min_lines or len("".join(run)) >= min_chars
                ):
                    deleted.update(range(start, end))
                seen.add(run)
        cleaned.append(
            "\n".join(line for i, line in enumerate(lines) if i not in deleted)
        )
    return cleaned


def test_suffix_array_ranks_and_lcp_match_sorted_suffixes(spark):
    rng = random.Random(0)
    sequences = [rng.choices([-700, 3, 900], k=rng.randint(1, 12)) for _ in range(120)]
    sequences += [[3] * 16, [3] * 21, [3, 900] * 9, [3] * 19 + [-700], sequences[0]]
    rows = [
        (sequence_id, 100 * sequence_id + offset, symbol)
        for sequence_id, symbols in enumerate(sequences)
        for offset, symbol in enumerate(symbols)
    ]
    suffixes = {
        position: sequences[sequence_id][position % 100 :]
        for sequence_id, position, _ in rows
    }
    sorted_suffixes = sorted(suffixes.values())
    ranks = {
        position: sorted_suffixes.index(suffix) for position, suffix in suffixes.items()
    }

    symbols_df = spark.createDataFrame(
        rows, "sequence long, position long, symbol long"
    )
    suffix_array = build_suffix_array(symbols_df)
    assert collect_sorted_tuples(suffix_array.suffixes, "position", "rank") == sorted(
        ranks.items()
    )
    assert collect_sorted_tuples(suffix_array.prefixes, "rank", "lcp") == [
        (rank, len(os.path.commonprefix(sorted_suffixes[rank - 1 : rank + 1])))
        for rank in sorted(set(ranks.values()))
    ]


@pytest.mark.parametrize(("min_lines", "min_chars"), [(3, 9), (5, 1000)])
def test_deletions_match_brute_force(spark, as_if_large, min_lines, min_chars):
    rng = random.Random(min_lines)
    vocabulary = ["a", "b", "cccc", "dddddddddd"]
    documents = [
        [
            rng.choice(5 * vocabulary + [f"own {n} {i}"])
            for i in range(rng.randint(1, 15))
        ]
        for n in range(40)
    ]
    rows = list(enumerate(map("\n".join, documents)))
    deduped_df = delete_repeated_runs(
        create_corpus_df(spark, rows[::-1]), min_lines, min_chars
    )
    expected_rows = list(
        enumerate(brute_force_line_dedup(documents, min_lines, min_chars))
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == expected_rows != rows


def test_line_dedup_handles_edge_cases(spark):
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    cases = [
        (1, None, None, 0),
        (2, "", "", 0),
        (3, "\n\n \n\n", "\n\n \n\n", 0),
        (4, "\n\n \n\n", "\n\n \n\n", 0),
        (5, f"{NOTICE}\nshort", f"{NOTICE}\nshort", 0),
        (5, f"{NOTICE}\nshort", f"{NOTICE}\nshort", 0),
        (6, f"\nshort\n\n{NOTICE} \r\n\n\nend\n", "\nshort\n\nend\n", 1),
        (6, NOTICE, "", 1),
        (None, f"no id\n{NOTICE}", "no id", 1),
        (7, "echo\n" * 7, "echo", 6),
        (8, long_text, long_text, 0),
        (9, f"top\n{long_text}\nbottom", "top\nbottom", 20_000),
    ]
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, [case[:2] for case in cases])
    )
    deduped_df = delete_repeated_runs(docs_df, count_as="count")
    assert deduped_df.columns == docs_df.columns and not uses_python_udf(deduped_df)
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "text", "count", "starts"
    ) == sort_rows((doc_id, text, count, "mine") for doc_id, _, text, count in cases)


def test_runs_are_maximal_and_reference_their_source(spark):
    rows = [(1, "x\na\nb\nc\nd\ne"), (2, "y\nz\na\nb\nc\nd\ne\nw")]
    runs_df = find_repeated_runs(create_corpus_df(spark, rows))
    assert collect_sorted_tuples(
        runs_df, "doc_id", "start", "end", "source_id", "source_start"
    ) == [(2, 2, 7, 1, 1)]


@pytest.mark.parametrize("as_stage", [False, True])
def test_frequent_short_runs_are_deduplicated(spark, tmp_path, as_stage):
    rows = [(n, f"Home\nMenu\nown {n}\nYes.\nend {n}\nShare") for n in range(9)]
    rows += [(9, "Share\nown 9\nMenu\nHome")]
    expected_rows = [
        rows[0],
        *((n, f"own {n}\nYes.\nend {n}") for n in range(1, 9)),
        (9, "own 9"),
    ]
    data_dir = write_corpus(tmp_path, documents=rows[::-1])
    if as_stage:
        deduped_df = corpus_pipeline.delete_repeated_lines(
            spark, create_corpus_df(spark, rows), data_dir
        )
    else:
        deduped_df = plans.texts_without_repeated_lines(spark, data_dir)
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == expected_rows
