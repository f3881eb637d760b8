"""Language identification by cross-parsing.

A text is parsed into phrases: its longest matches in a sample of each language. Encoding a phrase
costs log2(sample length) bits, so the phrase count times that cost estimates the cross entropy,
and the language with the lowest estimate is predicted. See Ziv and Merhav, "A Measure of Relative
Entropy Between Individual Sequences with Application to Universal Classification" (1993).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    explode,
    isnotnull,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    row_number,
    struct,
    xxhash64,
)

from tollwatch.llm.buffers import (
    SPACE,
    Chunks,
    Ragged,
    chunk_texts,
    slice_by_bytes,
    encode_texts,
)
from tollwatch.llm.columns import hash_to_uniform
from tollwatch.llm.shipping import prepare_workers
from tollwatch.llm.suffix_automaton import PADDING, build_automaton, count_phrases
from tollwatch.operators.joins import join_skewed_groups
from tollwatch.scratch import ScratchTable

UNDETERMINED = "und"
PASSAGE_CHARS = 256
# Texts are split into blocks for vectorized parsing. A block boundary ends the current phrase in
# every language.
BLOCK_BYTES = 256
LANES = 8192


class LanguageProfile(NamedTuple):
    """Suffix automaton and scoring parameters for one language.

    In a text of this language, the fraction of bytes that continue a phrase is expected to exceed
    ``min_continued``.
    """

    name: str
    automaton: np.ndarray
    bits_per_phrase: float
    min_continued: float = 0.0


def train_language_profiles(
    documents: DataFrame, sample_passages: int = 512, max_languages: int = 256
) -> list[LanguageProfile]:
    """Train a profile for each value of ``lang``, building each automaton in its own task.

    Each language is trained on at most ``sample_passages`` distinct passages of ``PASSAGE_CHARS``
    characters, sampled by hash from anywhere in its texts; the default takes about 2 MB. Rows with
    no label or no letters are ignored, and duplicates count once. Raises ``ValueError`` if there
    are more than ``max_languages`` labels, because every executor holds all automata.
    """
    prepare_workers(documents.sparkSession)
    labelled = documents.select(
        col("lang").cast("string"), _valid_text().alias("text")
    ).where(isnotnull("lang") & _has_letter())
    distinct_text_count = approx_count_distinct("text").alias("texts")
    text_counts = ScratchTable(labelled.groupBy("lang").agg(distinct_text_count))
    if text_counts.count > max_languages:
        raise ValueError(
            f"lang has {text_counts.count} values, more than max_languages"
        )

    sample_window = Window.partitionBy("lang").orderBy(xxhash64("passage"), "passage")
    passages = regexp_extract_all("text", lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    sample = (
        join_skewed_groups(labelled, text_counts, ["lang"])
        .where(hash_to_uniform("text") * col("texts") < max(2 * sample_passages, 64))
        .select("lang", explode(passages).alias("passage"))
        .distinct()
        .withColumn("place", row_number().over(sample_window))
        .where(col("place") <= sample_passages)
    )
    profiles = sample.groupBy("lang").applyInArrow(
        _train_profile, "lang string, automaton binary, size long, cutoff double"
    )
    return [
        LanguageProfile(
            row.lang,
            np.frombuffer(row.automaton, np.int32),
            np.log2(row.size + 1),
            row.cutoff,
        )
        for row in sorted(profiles.collect())
    ]


def identify_languages(
    documents: DataFrame, profiles: list[LanguageProfile]
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, based only on the row's full ``text``.

    The score is the predicted language's normalized likelihood times the fraction of bytes that
    continue a phrase, so it is low for ambiguous texts and unknown scripts. Null texts and texts
    with no letters get ``und`` with score 0, as does every text if ``profiles`` is empty. Ties go
    to the language listed first. Duplicate rows are preserved.
    """
    prediction = _prediction_column(documents.sparkSession, profiles)
    return documents.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language(
    documents: DataFrame, profiles: list[LanguageProfile], min_score: float = 0.2
) -> DataFrame:
    """Keep the rows whose text matches one of ``profiles`` with a score of at least ``min_score``.

    Chance matches give any text in a known script a moderate score, so a text must also reach the
    ``min_continued`` cutoff calibrated on held-out passages, minus a tolerance that shrinks with
    its length. Each block is checked against its best-matching language, so mixed-language texts
    can pass. Very short texts and close relatives of a known language may be false positives.

    If ``profiles`` is empty, every text that contains a letter is kept.
    """
    docs_with_letters = documents.where(_has_letter())
    if not profiles:
        return docs_with_letters
    prepare_workers(documents.sparkSession)
    profiles_bc = documents.sparkSession.sparkContext.broadcast(profiles)

    @arrow_udf("boolean")
    def is_identified(texts: pa.Array) -> pa.Array:
        _, scores, meets_cutoff = _classify_texts(texts, profiles_bc.value)
        return pa.array(meets_cutoff & (scores >= min_score))

    return docs_with_letters.where(is_identified(_valid_text()))


def _valid_text() -> Column:
    return make_valid_utf8("text")


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _train_profile(sample: pa.Table) -> pa.Table:
    passages = sample.sort_by("place")["passage"].combine_chunks()
    text = _normalize_texts(passages).values.tobytes()
    return pa.table(
        {
            "lang": sample["lang"][:1],
            "automaton": [build_automaton(text).tobytes()],
            "size": [len(text)],
            "cutoff": [_calibrate_cutoff(passages)],
        }
    )


def _calibrate_cutoff(passages: pa.Array) -> float:
    """Return the midpoint of the median scores of held-out passages, forwards and reversed.

    A quarter of the passages is held out. Reversing them simulates a foreign language with the same
    letters and word lengths. With fewer than four passages there is no holdout and the cutoff is 0.
    """
    n_holdout = len(passages) // 4
    if not n_holdout:
        return 0.0
    profiles = [
        LanguageProfile(
            "",
            build_automaton(_normalize_texts(passages[n_holdout:]).values.tobytes()),
            1.0,
        )
    ]
    positives = passages[:n_holdout]
    negatives = pc.utf8_reverse(passages[:n_holdout])
    return float(
        np.mean(
            [
                np.median(_classify_texts(texts, profiles)[1])
                for texts in (positives, negatives)
            ]
        )
    )


def _normalize_texts(texts: pa.Array) -> Ragged:
    """Lowercase, pad both ends with a space, and collapse ASCII non-letter runs to one space."""
    data, offsets = encode_texts(pc.utf8_lower(texts), b" ", b" ")
    is_letter = (data - np.uint8(ord("a")) < 26) | (data >= 0x80)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    return Ragged(np.maximum(data * is_letter, SPACE), offsets).where(keep_mask)


def _prediction_column(spark: SparkSession, profiles: list[LanguageProfile]) -> Column:
    undetermined = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
    if not profiles:
        return undetermined
    prepare_workers(spark)
    profiles_bc = spark.sparkContext.broadcast(profiles)

    @arrow_udf("lang string, score double")
    def predict_language(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        names = pa.array([profile.name for profile in profiles_bc.value])
        best_indices, scores, _ = _classify_texts(texts, profiles_bc.value)
        is_classifiable = has_letter.fill_null(False)
        return pc.make_struct(
            pc.if_else(is_classifiable, names.take(best_indices), UNDETERMINED),
            pc.if_else(is_classifiable, scores, 0.0),
            field_names=["lang", "score"],
        )

    return predict_language(_valid_text(), _has_letter())


def _classify_texts(
    texts: pa.Array, profiles: list[LanguageProfile]
) -> tuple[np.ndarray, ...]:
    """Return each text's best profile index, its score, and whether it meets the cutoffs."""
    results = [
        _classify_slice(texts[part], profiles) for part in slice_by_bytes(texts, 2**21)
    ]
    return tuple(map(np.concatenate, zip(*results)))


def _classify_slice(
    texts: pa.Array, profiles: list[LanguageProfile]
) -> tuple[np.ndarray, ...]:
    normalized = _normalize_texts(texts)
    cutoffs = np.array([profile.min_continued for profile in profiles])
    phrase_counts = np.zeros((len(profiles), len(texts)))
    excess = np.zeros(len(texts))
    for blocks, counts in _count_block_phrases(normalized, profiles):
        phrase_counts += [
            np.bincount(blocks.owners, count, len(texts)) for count in counts
        ]
        max_phrases = (1 - cutoffs[counts.argmin(axis=0)]) * blocks.lengths
        excess += np.bincount(
            blocks.owners, counts.min(axis=0) - max_phrases, len(texts)
        )
    bits = phrase_counts * [[profile.bits_per_phrase] for profile in profiles]
    best_indices = bits.argmin(axis=0)
    likelihood = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
    continuation_rate = (
        1 - phrase_counts[best_indices, np.arange(len(texts))] / normalized.lengths
    )
    # sqrt(length) is at least two standard deviations of a count over that many bytes.
    return (
        best_indices,
        likelihood * continuation_rate,
        excess <= np.sqrt(normalized.lengths),
    )


def _count_block_phrases(
    normalized: Ragged, profiles: list[LanguageProfile]
) -> Iterator[tuple[Chunks, np.ndarray]]:
    """Yield batches of text blocks with their phrase counts per language and block."""
    for blocks in chunk_texts(normalized, BLOCK_BYTES, 0, PADDING, LANES):
        lanes = np.ascontiguousarray(blocks.content.T)
        counts = np.array(
            [count_phrases(profile.automaton, lanes) for profile in profiles]
        )
        yield blocks, counts - (BLOCK_BYTES - blocks.lengths)
