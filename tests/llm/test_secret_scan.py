"""Tests for secret scanning. All credentials in these tests are fake."""

import hashlib
import random
import re
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
import pytest
from pyspark.sql.functions import array_contains, avg, lit

from tests.llm.support import (
    create_corpus_df,
    generate_text,
    uses_python_udf,
    collect_sorted_tuples,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import records
from tollwatch.llm import plans
from tollwatch.llm.secret_scan import (
    ASSIGNMENT_PATTERN,
    bootstrap_samples,
    train_log_ratios,
    score_randomness,
    scan_secrets,
)

FRAGMENTS = (
    "token| Api_Key|PASSWD|ſecret|=|: |'|\"|  |\n|😀|AKIA|QW3RT7Y|0123abcd|deadbeef|x.y/z+|K"
).split("|")


@pytest.fixture(scope="module")
def log_ratios(spark) -> np.ndarray:
    rows = [(None, None), *((seed, generate_text(200, seed)) for seed in range(20))]
    documents_df = with_conflicting_columns(create_corpus_df(spark, rows))
    return train_log_ratios(bootstrap_samples(documents_df, size=2000))


def find_regex_spans(text: str) -> list[str]:
    rules = {
        "assign": (ASSIGNMENT_PATTERN, 2, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(rules.items())
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def test_plan_matches_regex_reference(spark, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=150)) for _ in range(300)]
    texts += [None, "", "token:token:abcdefghijklmn", "0123456789abcdef, " * 20_000]
    data_dir = write_corpus(tmp_path, documents=enumerate(texts))
    findings = records(plans.secret_findings(spark, data_dir))
    assert len(findings) == len(texts)
    for row in findings:
        expected_spans = find_regex_spans(texts[row["doc_id"]] or "")
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", row["spans"]) == expected_spans
        )
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(
                span.startswith(kind) for span in expected_spans
            )
    assert all(
        any(row[name] for row in findings) for name in ("n_assign", "n_access", "n_hex")
    )


def test_score_is_log_likelihood_ratio_of_smoothed_markov_chains(spark):
    samples = [
        ("ab", True),
        ("ab", True),
        ("aa", False),
        (None, True),
        ("", False),
        ("ab", None),
    ]
    ratios = train_log_ratios(
        spark.createDataFrame(samples, "token string, is_random boolean")
    )

    def smoothed_prob(count: int, total: int) -> float:
        return 0.98 * (count + 0.1) / (total + 6.7) + 0.02 / 67

    expected_bits = np.log2(
        smoothed_prob(2, 2) ** 2 / (smoothed_prob(1, 1) * smoothed_prob(0, 1))
    )
    actual_bits = spark.range(1).select(score_randomness(lit("ab"), ratios)).first()[0]
    assert actual_bits == pytest.approx(expected_bits, abs=0.002)


def test_distinguishes_unseen_keys_from_identifiers(spark, log_ratios):
    rng = random.Random(1)
    alphabets = [ascii_letters + digits, ascii_uppercase + "234567", digits + "ABCDEF"]
    keys = [
        "".join(rng.choices(alphabet, k=28))
        for alphabet in alphabets
        for _ in range(100)
    ]
    identifiers = [
        generate_text(5, seed).replace(" ", sep)
        for sep in "_/-"
        for seed in range(100, 170)
    ]
    identifiers += [
        generate_text(4, seed).title().replace(" ", "") + "2"
        for seed in range(200, 270)
    ]
    identifiers += [str(rng.randrange(10**19)) for _ in range(20)]
    rows = [(0, identifier) for identifier in identifiers] + [(1, key) for key in keys]
    scanned_df = scan_secrets(create_corpus_df(spark, rows), log_ratios)
    is_flagged = array_contains("secrets.kind", "random").cast("int")
    flag_rates = dict(scanned_df.groupBy("doc_id").agg(avg(is_flagged)).collect())
    assert flag_rates[0] < 0.01 and flag_rates[1] > 0.98


def test_handles_edge_case_documents_without_python_udfs(spark, log_ratios):
    key = "Zq8Xw2Lm9Pb4Hc7Tg5Rd"
    prefix = "😀 " + generate_text(200_000, 1) + " "
    rows = [
        (None, None),
        (1, ""),
        (2, prefix + key),
        (2, prefix + key),
        (3, key * 20_000),
    ]
    scanned_df = scan_secrets(
        with_conflicting_columns(create_corpus_df(spark, rows)), log_ratios
    )
    assert not uses_python_udf(scanned_df)
    assert collect_sorted_tuples(
        scanned_df, "doc_id", "secrets.kind", "secrets.start", "secrets.end"
    ) == [
        (1, [], [], []),
        *2 * [(2, ["random"], [len(prefix)], [len(prefix + key)])],
        (3, ["random"], [0], [400_000]),
        (None, [], [], []),
    ]
