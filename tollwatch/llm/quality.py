"""Supervised document quality scoring with a byte-level convolutional network."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, octet_length

from tollwatch.llm.buffers import slice_by_bytes
from tollwatch.llm.byte_network import ByteNetwork, encode_symbols, train
from tollwatch.llm.columns import select_keyed_texts
from tollwatch.llm.shipping import prepare_workers
from tollwatch.scratch import materialize


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_sample_texts: int = 8000,
    max_sample_bytes: int = 32 * 2**20,
    steps: int = 500,
    seed: int = 0,
) -> ByteNetwork:
    """Fit the network to ``labels``, which has ``doc_id`` and a ``quality`` of 1 (good) or 0.

    Training uses a hash-based sample of up to ``max_sample_texts`` distinct texts totalling at most
    ``max_sample_bytes``. Texts larger than 1/32 of that budget are excluded. Conflicting labels for
    a text are averaged. Null ids, null labels and empty texts are ignored. With no training data,
    the network predicts 0.5 for every text.
    """
    mean_labels = materialize(
        labels.select(col("doc_id").cast("long"), col("quality").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    texts = select_keyed_texts(documents)
    sampled_labels = (
        texts.select("doc_id", "digest", octet_length("text").alias("size"))
        .where(col("size").between(1, max_sample_bytes // 32))
        .join(mean_labels, "doc_id")
        .groupBy("digest", "size")
        .agg(avg("quality").alias("quality"))
        .orderBy("digest")
        .limit(max_sample_texts)
        .toArrow()
    )
    sampled_labels = sampled_labels.filter(
        np.cumsum(sampled_labels["size"].to_numpy()) <= max_sample_bytes
    )
    sample = (
        texts.join(
            broadcast(documents.sparkSession.createDataFrame(sampled_labels)), "digest"
        )
        .select("digest", "text", "quality")
        .dropDuplicates(["digest"])
        .toArrow()
        .sort_by("digest")
    )
    contents = sample["text"].cast("binary").to_pylist()
    return train(contents, sample["quality"].to_numpy(), steps, seed)


def score_quality(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``score``, the probability that a document is good, based only on its full ``text``.

    Null or empty texts score 0. Duplicate rows are preserved.
    """
    prepare_workers(documents.sparkSession)

    @arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        batches = (
            encode_symbols(texts[chunk]) for chunk in slice_by_bytes(texts, 2**18)
        )
        return pa.array(
            np.concatenate([network.predict(x) * (x.lengths > 0) for x in batches])
        )

    return documents.withColumn("score", predict_quality("text"))
