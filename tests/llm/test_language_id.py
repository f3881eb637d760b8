import random
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    SYLLABLES,
    create_corpus_df,
    generate_text,
    read_sample_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import records, get_sample_dir
from tollwatch.llm import plans
from tollwatch.llm.language_id import (
    LanguageProfile,
    identify_languages,
    filter_by_language,
    train_language_profiles,
)
from tollwatch.llm.suffix_automaton import build_automaton, count_phrases

LABELLED_ROWS = [
    (seed, generate_text(150, seed, lang), lang)
    for lang in SYLLABLES
    for seed in range(8)
]
INVALID_ROWS = [
    (None, None, "north"),
    (1, "1 2 3", "digits"),
    (2, generate_text(50, 1), None),
]


@pytest.fixture(scope="module")
def languages(spark) -> list[LanguageProfile]:
    return train_language_profiles(
        with_conflicting_columns(create_corpus_df(spark, LABELLED_ROWS + INVALID_ROWS))
    )


@settings(deadline=None, database=None)
@given(
    st.text("abcé", min_size=1, max_size=60), st.text("abcdé", min_size=1, max_size=40)
)
def test_automaton_phrase_count_matches_substring_search(sample, text):
    sample, text = sample.encode(), text.encode()
    phrase_count, start = 1, 0
    for end in range(1, len(text)):
        if text[start : end + 1] not in sample:
            phrase_count, start = phrase_count + 1, end
    byte_matrix = np.frombuffer(text, np.uint8)[:, None]
    assert count_phrases(build_automaton(sample), byte_matrix).tolist() == [
        phrase_count
    ]


def test_language_id_handles_edge_cases(spark, languages):
    lang_by_text = {
        None: "und",
        "": "und",
        "12 + 3 = ½ …": "und",
        generate_text(12, 50, "south").upper(): "south",
        generate_text(3, 51, "east"): "east",
        generate_text(3000, 52, "south")
        + " "
        + generate_text(400_000, 53, "north"): "north",
    }
    rows = 2 * [(None, text, "wrong") for text in lang_by_text]
    predictions = records(
        identify_languages(
            with_conflicting_columns(create_corpus_df(spark, rows)), languages
        )
    )
    assert [row["lang_pred"] for row in predictions] == 2 * list(lang_by_text.values())
    for row in predictions:
        assert (
            row["score"] == 0 if row["lang_pred"] == "und" else 0.5 < row["score"] <= 1
        )


def test_filter_keeps_only_known_languages(spark, languages):
    rows = [
        (1, generate_text(30, 60), None),
        (2, "これは知らない言葉で書かれた文です", "north"),
        (3, None),
        (4, "42"),
    ]
    docs_df = with_conflicting_columns(create_corpus_df(spark, rows))
    filtered_df = filter_by_language(docs_df, languages)
    assert (
        filtered_df.columns,
        collect_sorted_tuples(filtered_df, "doc_id", "score"),
    ) == (docs_df.columns, [(1, "mine")])
    assert collect_sorted_tuples(filter_by_language(docs_df, []), "doc_id") == [
        (1,),
        (2,),
    ]
    assert set(
        collect_sorted_tuples(identify_languages(docs_df, []), "lang_pred", "score")
    ) == {("und", 0.0)}


def test_filter_drops_unknown_languages_in_known_script(spark, languages):
    rng = random.Random(0)

    def generate_random_text(syllables) -> str:
        return " ".join(
            "".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(200)
        )

    # Both unknown-language texts are synthetic.
    unknown_texts = [
        generate_random_text(string.ascii_lowercase),
        generate_random_text("ka su lo ti en aa mi ss uo".split()),
    ]
    known_texts = [
        generate_text(count, 70, lang)
        for lang in SYLLABLES
        for count in (2, 10, 200, 5000)
    ]
    known_texts.append(f"{generate_text(200, 71)} {generate_text(200, 72, 'south')}")
    docs_df = create_corpus_df(spark, enumerate(known_texts + unknown_texts))
    assert min(
        collect_sorted_tuples(identify_languages(docs_df, languages), "score")
    ) > (0.2,)
    assert collect_sorted_tuples(
        filter_by_language(docs_df, languages), "text"
    ) == sorted(zip(known_texts))


def test_ties_are_broken_by_language_name(spark):
    identical_profiles = train_language_profiles(
        create_corpus_df(
            spark, [(1, generate_text(99, 1), "b"), (2, generate_text(99, 1), "a")]
        )
    )
    (row,) = records(
        identify_languages(
            create_corpus_df(spark, [(3, generate_text(20, 2))]), identical_profiles
        )
    )
    assert row["lang_pred"] == "a" and row["score"] <= 0.5


def test_training_ignores_order_and_duplicates_and_enforces_limits(spark, languages):
    retrained_profiles = train_language_profiles(
        create_corpus_df(spark, 3 * LABELLED_ROWS[::-1]).repartition(5)
    )
    assert [profile.name for profile in languages] == sorted(SYLLABLES)
    assert all(
        np.array_equal(a.automaton, b.automaton)
        for a, b in zip(languages, retrained_profiles)
    )
    small_profiles = train_language_profiles(
        create_corpus_df(spark, LABELLED_ROWS), sample_passages=2
    )
    assert all(profile.bits_per_phrase < 10.1 for profile in small_profiles)
    with pytest.raises(ValueError, match="max_languages"):
        train_language_profiles(create_corpus_df(spark, LABELLED_ROWS), max_languages=2)


def test_plan_is_accurate_on_held_out_documents(spark):
    data_dir = get_sample_dir("sf0.01")
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(data_dir, "documents")
    }
    predictions = records(plans.document_languages(spark, data_dir))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(labels) and np.mean(is_correct) > 0.97
