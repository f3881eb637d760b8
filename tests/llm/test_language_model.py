import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    create_corpus_df,
    split_words,
    generate_text,
    run_duckdb_query,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records, get_sample_dir
from tollwatch.llm import buffers, expected, language_model, plans
from tollwatch.llm.context_mixing import (
    ContextMixer,
    Predictor,
    initial_weights,
    read_grams,
)
from tollwatch.llm.language_model import (
    LanguageModel,
    train_language_model,
    build_mixing_scorer,
)
from tollwatch.llm.text_scoring import score_texts
from tollwatch.llm.unigram import unigram_scorer

PHRASES = [
    "the ferry leaves at dawn",
    "a heron stands in reeds",
    "rain drums on tin roofs",
]
TRAINING_TEXTS = [
    " ".join(random.Random(seed).choices(PHRASES, k=12)) for seed in range(30)
]
TRAINING_TEXTS += [generate_text(200, seed) for seed in range(30)]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return train_language_model(
        create_corpus_df(spark, enumerate([*TRAINING_TEXTS, None]))
    )


@pytest.fixture(scope="module")
def mixer(model) -> ContextMixer:
    """Build an unsharded equivalent of ``model``, counting n-grams without Spark."""
    ngram_counts = np.unique(
        read_grams(pa.array([*TRAINING_TEXTS, None])).values, return_counts=True
    )
    return ContextMixer(
        [Predictor.count(order, *ngram_counts) for order in range(6)], model.weights
    )


def total_code_length(mixer: ContextMixer, text: str | None) -> float:
    return mixer.code_lengths(read_grams(pa.array([text], pa.string())).values).sum(
        dtype=float
    )


def test_ngrams_encode_normalized_words_and_end_marker():
    ngrams = read_grams(pa.array([" Ab\n\tÇ ", None]))
    assert bytes((ngrams.values >> 40).tolist()) == "ab Ç ".encode() + b"\xff\xff"
    assert int(ngrams.values[-1]).to_bytes(6, "little") == b"     \xff"


def test_count_keys_flushes_full_buffer_without_losing_counts(monkeypatch):
    monkeypatch.setattr(buffers, "TALLY_KEYS", 40)
    batches = np.random.default_rng(0).integers(-30, 30, size=(9, 25))
    partial_counts = [
        Counter(dict(zip(keys, counts))) for keys, counts in buffers.count_keys(batches)
    ]
    assert len(partial_counts) > 1 and sum(partial_counts, Counter()) == Counter(
        batches.ravel()
    )


def test_predictors_count_bits_after_each_context(mixer):
    ngrams = read_grams(pa.array([*TRAINING_TEXTS, None])).values
    ngram_bytes = [int(ngram).to_bytes(6, "little") for ngram in ngrams]
    zeros, ones = np.stack(
        [predictor.bit_counts(ngrams[::5000]) for predictor in mixer.predictors], axis=1
    )
    for column, ngram in enumerate(ngram_bytes[::5000]):
        for order, bit in [(0, 0), (1, 3), (2, 4), (4, 6), (5, 7)]:
            context_matches = (
                other
                for other in ngram_bytes
                if other[5 - order : 5] == ngram[5 - order : 5]
            )
            prefix_counts = Counter(other[5] >> 7 - bit for other in context_matches)
            prefix = ngram[5] >> 8 - bit << 1
            assert zeros[order, bit, column] == prefix_counts[prefix]
            assert ones[order, bit, column] == prefix_counts[prefix + 1]


def test_next_byte_probabilities_sum_to_one(mixer):
    for context in (b"ferry", b"     ", b"#?!~q"):
        ngrams = [
            int.from_bytes(context + bytes([byte]), "little") for byte in range(256)
        ]
        total = np.exp2(-mixer.code_lengths(np.array(ngrams))).sum()
        assert total == pytest.approx(1, abs=1e-4)


def test_trained_weights_and_fluent_word_order_reduce_code_length(mixer):
    unseen_text = " ".join([*PHRASES, generate_text(300, seed=99)])
    untrained_mixer = mixer._replace(weights=initial_weights())
    assert total_code_length(mixer, unseen_text) < 0.98 * total_code_length(
        untrained_mixer, unseen_text
    )
    fluent_text = " ".join(PHRASES)
    assert 3 * total_code_length(mixer, fluent_text) < total_code_length(
        mixer, " ".join(sorted(fluent_text.split()))
    )


@pytest.mark.parametrize("common_keys", [500, 2**20])
def test_edge_case_scores_match_unsharded_model(
    spark, model, mixer, monkeypatch, common_keys
):
    monkeypatch.setattr(language_model, "GRAMS_PER_SHARD", 200)
    texts = [
        None,
        "",
        " \n",
        "Heron",
        "heron",
        generate_text(100_000, 1),
        "x" * 100_000,
        "Heron",
    ]
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, [(None, text) for text in texts])
    )
    docs_df = docs_df.withColumn("original", col("text"))
    scorer = build_mixing_scorer(docs_df, model)
    scored_rows = records(score_texts(docs_df, scorer, common_keys=common_keys))
    assert len(scored_rows) == len(texts)
    for row in scored_rows:
        bits = total_code_length(mixer, row["original"])
        byte_count = sum(len(word) + 1 for word in split_words(row["original"])) + 1
        assert row["score"] == pytest.approx(-bits * math.log10(2))
        assert row["bits_per_byte"] == pytest.approx(bits / byte_count)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    docs_df = create_corpus_df(spark, [(1, "some text")]).select("text")
    scorer = build_mixing_scorer(
        docs_df, train_language_model(create_corpus_df(spark, []))
    )
    assert collect_sorted_tuples(score_texts(docs_df, scorer), "bits_per_byte") == [
        (8.0,)
    ]


@pytest.mark.parametrize("common_words", [1, 50, 2**22])
def test_unigram_scores_do_not_depend_on_common_word_limit(spark, common_words):
    rows = [(seed, generate_text(80, seed).title()) for seed in range(12)]
    rows += [
        (1, None),
        (2, ""),
        (3, "É é"),
        rows[5],
        (None, generate_text(50_000, 1)),
        (4, "w" * 9999),
    ]
    train_counts = Counter(
        w
        for doc_id, text in rows
        if doc_id and doc_id % 2
        for w in [*split_words(text), None]
    )
    smoothed_total = train_counts.total() + 0.1 * (len(train_counts) + 1)
    docs_df = with_conflicting_columns(create_corpus_df(spark, rows)).withColumn(
        "original", col("text")
    )
    scorer = unigram_scorer(docs_df, col("doc_id") % 2 == 1)
    scored_rows = records(score_texts(docs_df, scorer, common_keys=common_words))
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        token_counts = [
            train_counts[word] for word in [*split_words(row["original"]), None]
        ]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert (row["train_tokens"], row["known"]) == (train_counts.total(), "mine")
        assert row["base_score"] == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        )


def test_plan_matches_reference_sql_and_beats_unigram_baseline_on_held_out_texts(spark):
    data_dir = get_sample_dir("sf0.01")
    result = plans.document_likelihoods(spark, data_dir).toArrow()
    expected_table = run_duckdb_query(data_dir, expected.UNIGRAM_SCORES)
    assert_same_rows(result.select(expected_table.column_names), expected_table)
    held_out = result.filter(result["held_out"]).to_pandas()
    assert held_out.base_score.sum() < held_out.score.sum() < 0
