"""Score document predictability, in bits per byte, with a context-mixing language model.

A compressor would learn its counts and weights in one sequential pass. Counts are independent of
order, so here they are aggregated over the corpus and kept in a table that grows with it. The table
is hash-partitioned into shards by the last three bytes of context. A task can build the predictors
for all long contexts in its shard, and the short-context predictors are small enough to broadcast.

Each shard trains the mixer's weights online, and the results are averaged. Scoring does not update
the model, so each distinct n-gram is evaluated once and no score depends on other documents.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tollwatch.llm.buffers import split_batches, count_keys
from tollwatch.llm.context_mixing import (
    CONTEXT_BYTES,
    SYMBOL_MASK,
    ContextMixer,
    Predictor,
    context_mask,
    initial_weights,
    read_grams,
)
from tollwatch.llm.shipping import prepare_workers
from tollwatch.llm.text_scoring import Scorer
from tollwatch.scratch import materialize

SHARDED_BYTES = 3
GRAMS_PER_SHARD = 100_000
# A frequent n-gram is repeated up to this many times in training, with its weight split among them.
MAX_TRAINING_REPEATS = 256


class LanguageModel(NamedTuple):
    """N-gram counts (``gram``, ``count``), short-context predictors and mixer weights."""

    grams: DataFrame
    short_predictors: list[Predictor]
    weights: np.ndarray


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Train a model on every byte of the ``text`` column.

    Nulls are treated as empty, and duplicates count each time. With no training text, every byte
    costs eight bits.
    """
    prepare_workers(documents.sparkSession)
    grams = _count_grams(documents, "count")
    # Safe to collect for any corpus size: UTF-8 has fewer than three million three-byte sequences.
    suffix = F.col("gram").bitwiseAND(SYMBOL_MASK | context_mask(SHARDED_BYTES - 1))
    suffix_counts = [
        col.to_numpy() for col in grams.groupBy(suffix).sum("count").toArrow().columns
    ]
    short_predictors = [
        Predictor.count(order, *suffix_counts) for order in range(SHARDED_BYTES)
    ]
    model = LanguageModel(grams, short_predictors, initial_weights())
    avg_weights = (
        _map_shards(model, grams, _train_shard, "place long, weight float, use double")
        .where("use > 0")
        .groupBy("place")
        .agg(expr("sum(weight * use) / sum(use)").alias("weight"))
        .toArrow()
    )
    model.weights[avg_weights["place"].to_numpy()] = avg_weights["weight"].to_numpy()
    return model


def build_mixing_scorer(documents: DataFrame, model: LanguageModel) -> Scorer:
    """Build a scorer for ``score_texts`` that outputs ``score`` and ``bits_per_byte``.

    ``score`` is the log10 probability of the whole text. The scored bytes are its words with A-Z
    lowercased, a space after each, and an end marker. A null or blank text is just the end marker.
    """
    counts = model.grams.unionByName(
        _count_grams(documents, "uses"), allowMissingColumns=True
    )
    code_lengths = _map_shards(
        model, counts, _score_shard, "key long, uses long, weight float"
    )

    def build_score_columns(
        n_bytes: Column, _: Column, bits: Column
    ) -> dict[str, Column]:
        return {"score": bits * -math.log10(2), "bits_per_byte": bits / n_bytes}

    return Scorer(read_grams, materialize(code_lengths), build_score_columns)


def _count_grams(documents: DataFrame, name: str) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram_arrays = (
            read_grams(batch["text"]).values for batch in split_batches(batches, 2**21)
        )
        for grams, counts in count_keys(gram_arrays):
            yield pa.record_batch({"gram": grams, "count": counts})

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "gram long, count long"
    )
    return materialize(partial_counts.groupBy("gram").agg(F.sum("count").alias(name)))


def _map_shards(
    model: LanguageModel,
    rows: DataFrame,
    work: Callable[[ContextMixer, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each shard of ``rows``, with a mixer built from that shard's counts."""
    model_bc = rows.sparkSession.sparkContext.broadcast(
        (model.short_predictors, model.weights)
    )

    def process_shard(shard: pa.Table) -> pa.Table:
        low_order, weights = model_bc.value
        training = shard.select(["gram", "count"]).drop_null()
        gram_counts = [col.to_numpy() for col in training.columns]
        high_order = (
            Predictor.count(order, *gram_counts)
            for order in range(len(low_order), CONTEXT_BYTES + 1)
        )
        return work(ContextMixer([*low_order, *high_order], weights.copy()), shard)

    context_hash = xxhash64(F.col("gram").bitwiseAND(context_mask(SHARDED_BYTES)))
    n_shards = rows.count() // GRAMS_PER_SHARD + 1
    return rows.groupBy(pmod(context_hash, lit(n_shards))).applyInArrow(
        process_shard, schema
    )


def _train_shard(mixer: ContextMixer, shard: pa.Table) -> pa.Table:
    grams, counts = (col.to_numpy() for col in shard.sort_by("gram").columns)
    repeats = np.minimum(np.ceil(counts / counts.mean()), MAX_TRAINING_REPEATS).astype(
        np.int64
    )
    indices = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(grams)), repeats)
    )
    usage = (
        mixer.learn(grams[indices], (counts / counts.mean() / repeats)[indices])
        * counts.mean()
    )
    return pa.table(
        {"place": np.arange(len(usage)), "weight": mixer.weights, "use": usage}
    )


def _score_shard(mixer: ContextMixer, shard: pa.Table) -> pa.Table:
    grams, counts = shard.select(["gram", "uses"]).drop_null().columns
    return pa.table(
        {"key": grams, "uses": counts, "weight": mixer.code_lengths(grams.to_numpy())}
    )
