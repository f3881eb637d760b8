"""A smoothed unigram language model, used as a baseline for stronger models."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log10

from tollwatch.llm.buffers import Ragged, split_batches, count_keys, hash_words
from tollwatch.llm.context_mixing import END_MARKER
from tollwatch.llm.shipping import prepare_workers
from tollwatch.llm.text_scoring import Scorer
from tollwatch.scratch import materialize

SMOOTHING = 0.1


def unigram_scorer(documents: DataFrame, is_training: Column) -> Scorer:
    """Build a unigram scorer for ``score_texts``.

    The scorer outputs ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    Tokens are words with A-Z lowercased, plus one end marker. Null text is treated as empty. Tokens
    are counted by 63-bit hash over all rows where ``is_training`` is true, including duplicates.
    Given N training tokens and a vocabulary of size V, a token seen c times contributes
    log10((c + 0.1) / (N + 0.1 * (V + 1))).
    """
    prepare_workers(documents.sparkSession)
    word_counts = materialize(_count_words(documents, is_training))
    total, vocab_size = word_counts.selectExpr(
        "zeroifnull(sum(count))", "count_if(count > 0)"
    ).first()
    unseen_log_prob = math.log10(SMOOTHING / (total + SMOOTHING * (vocab_size + 1)))

    def build_columns(
        n_tokens: Column, n_known: Column, gain: Column
    ) -> dict[str, Column]:
        return {
            "n_tokens": n_tokens,
            "n_known": n_known,
            "train_tokens": lit(total).cast("long"),
            "base_score": n_tokens * unseen_log_prob + gain,
        }

    gain_over_unseen = log10(col("count") / SMOOTHING + 1)
    return Scorer(
        _tokenize, word_counts.withColumn("weight", gain_over_unseen), build_columns
    )


def _tokenize(texts: pa.Array) -> Ragged:
    """Return token hashes with the lowest bit cleared, leaving it free for the training flag."""
    hashes, offsets = hash_words(texts, b" " + END_MARKER)
    return Ragged(hashes.view(np.int64) & -2, offsets)


def _count_words(documents: DataFrame, is_training: Column) -> DataFrame:
    """Count each token ``key`` in training rows (``count``) and in all rows (``uses``)."""

    def tokenize_and_flag(batch: pa.RecordBatch) -> np.ndarray:
        tokens = _tokenize(batch["text"])
        return tokens.values + np.repeat(np.asarray(batch["training"]), tokens.lengths)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in count_keys(
            map(tokenize_and_flag, split_batches(batches, 2**21))
        ):
            yield pa.record_batch(
                {"key": keys & -2, "count": counts * (keys & 1), "uses": counts}
            )

    return (
        documents.select("text", coalesce(is_training, lit(False)).alias("training"))
        .mapInArrow(count_partition, "key long, count long, uses long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"), F.sum("uses").alias("uses"))
    )
