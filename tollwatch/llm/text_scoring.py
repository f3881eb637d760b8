"""Score texts by summing per-key weights from a lookup table of any size."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from tollwatch.llm.buffers import Ragged, slice_by_bytes
from tollwatch.llm.columns import top_k_frequency_threshold, unwrap_rows
from tollwatch.llm.shipping import prepare_workers
from tollwatch.scratch import materialize


class Scorer(NamedTuple):
    """A scoring model prepared for a specific set of documents.

    ``keys_of`` extracts signed 64-bit keys from texts. ``weights`` has a row for every ``key`` in
    the documents, with its frequency (``uses``) and a non-negative ``weight``. ``results`` builds
    output columns from a text's key count, number of positive weights, and total weight.
    """

    keys_of: Callable[[pa.Array], Ragged]
    weights: DataFrame
    results: Callable[[Column, Column, Column], dict[str, Column]]


def score_texts(
    documents: DataFrame, *scorers: Scorer, common_keys: int = 2**20
) -> DataFrame:
    """Replace ``text`` with the results of all ``scorers`` in one scan, preserving every row.

    Up to ``common_keys`` of each scorer's most frequent keys are broadcast for map-side lookup. The
    rest go through a join, which therefore has no hot keys. Both paths give the same results.
    """
    prepare_workers(documents.sparkSession)
    is_common = [
        top_k_frequency_threshold(scorer.weights, common_keys) for scorer in scorers
    ]
    sums = (
        _sum_common_key_weights(*pair).alias(f"sums_{n}")
        for n, pair in enumerate(zip(scorers, is_common))
    )
    # A struct needs at least one field, so blank the text here and drop it at the end.
    row = struct("*").withField("text", lit("")).alias("row")
    scanned = materialize(
        documents.select(row, *sums, monotonically_increasing_id().alias("id"))
    )

    joined, results = scanned, {}
    for n, scorer in enumerate(scorers):
        common, rare = col(f"sums_{n}"), col(f"rare_{n}")
        aggregates = struct(
            count("*").alias("positive"), F.sum("weight").alias("total")
        )
        rare_sums = (
            scanned.select("id", explode(common["others"]).alias("key"))
            .join(scorer.weights.where(~is_common[n] & (col("weight") > 0)), "key")
            .groupBy("id")
            .agg(aggregates.alias(f"rare_{n}"))
        )
        joined = joined.join(rare_sums, "id", "left")
        totals = (
            common[name] + zeroifnull(rare[name]) for name in ("positive", "total")
        )
        results |= scorer.results(common["keys"], *totals)
    return unwrap_rows(joined, **results).drop("text")


def _sum_common_key_weights(scorer: Scorer, is_common: Column) -> Column:
    table = scorer.weights.where(is_common).select("key", "weight")
    extract_keys = scorer.keys_of
    keys, weights = (column.to_numpy() for column in table.toArrow().columns)
    # Missing keys resolve to index -1, which maps to the appended weight of 0.
    broadcast_lookup = table.sparkSession.sparkContext.broadcast(
        (pd.Index(keys), np.append(weights, 0.0))
    )

    def sum_chunk_weights(texts: pa.Array) -> pa.Array:
        (index, weights), keys = broadcast_lookup.value, extract_keys(texts)
        positions = index.get_indexer(keys.values)
        key_weights = weights[positions]
        return pc.make_struct(
            keys.lengths,
            keys.sums(key_weights > 0, np.int64),
            keys.sums(key_weights, np.float64),
            keys.only(np.flatnonzero(positions < 0)).to_arrow(),
            field_names=["keys", "positive", "total", "others"],
        )

    @arrow_udf("keys long, positive long, total double, others array<long>")
    def sum_common_weights(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sum_chunk_weights(texts[chunk]) for chunk in slice_by_bytes(texts, 2**19)]
        )

    return sum_common_weights("text")
