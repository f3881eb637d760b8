"""Pack tokenized documents into training sequences, splitting only those too long to fit."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tollwatch.llm.best_fit import OpenBins
from tollwatch.llm.buffers import lengths_to_offsets, split_batches, ragged_ranges
from tollwatch.llm.columns import unwrap_rows
from tollwatch.llm.shipping import prepare_workers
from tollwatch.llm.tokenizing import TextEncoder, TokenizerFile
from tollwatch.operators.joins import join_skewed_groups
from tollwatch.scratch import ScratchTable

SEQUENCE_TOKENS = 2048


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit).

    Each document is encoded as its token ids followed by ``eos_id``; null text is treated as empty.
    A document longer than ``capacity`` is split into full pieces, with the remainder as the first
    piece. Rows are processed independently, regardless of id. ``tokenizer_file`` is a JSON file in
    the ``tokenizers`` library's format and only needs to exist on the submitting machine.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    tokenizer_bc = spark.sparkContext.broadcast(TokenizerFile.read(tokenizer_file))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_bc.value)
        for batch in split_batches(batches, 2**19):
            tokens = encoder.encode(batch["text"])
            ids = np.insert(tokens.values, tokens.offsets[1:], eos_id).astype(
                "<u4", copy=False
            )
            n_full_pieces, remainder = np.divmod(tokens.lengths, capacity)
            pieces = ragged_ranges(0, n_full_pieces + 1)
            row_indices = pieces.owners()
            is_first = pieces.values == 0
            first_length = remainder[row_indices] + 1
            lengths = np.where(is_first, first_length, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": pieces.values.astype(np.int32),
                    "start": first_length + pieces.values * capacity - lengths,
                    "length": lengths,
                    "ids": [
                        ids[a:b].tobytes()
                        for a, b in pairwise(lengths_to_offsets(lengths).tolist())
                    ],
                }
            )

    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = 4096,
    stream_pieces: int = 16_384,
) -> DataFrame:
    """Assign each piece from ``tokenize_into_pieces`` a ``sequence_id`` and an ``offset`` in it.

    Pieces are hash-partitioned into streams of about ``stream_pieces``, and each stream is packed
    by online best fit with ``open_bins`` open sequences. A stream is processed in batches of
    ``open_bins`` pieces, each sorted longest first so that short pieces fill the space left by long
    ones. Duplicate pieces are all packed, and are salted to spread them across streams. Pieces are
    contiguous within a sequence, but sequence ids are not consecutive.
    """
    keyed_pieces = ScratchTable(
        pieces.select(
            monotonically_increasing_id().alias("key"),
            xxhash64("doc_id", "piece", "length").alias("draw"),
            "length",
            struct("*").alias("row"),
        )
    )
    metadata = keyed_pieces.rows.drop("row")
    duplicate_hashes = metadata.groupBy("draw").count().where("count > 1")
    salted_hash = when(isnull("count"), col("draw")).otherwise(xxhash64("draw", "key"))
    n_streams = max(math.ceil(keyed_pieces.count / stream_pieces), 1)

    def pack_stream(stream: pa.Table) -> pa.Table:
        stream = stream.sort_by("draw")
        batch_ids = np.arange(len(stream)) // open_bins
        stream = stream.take(np.lexsort((-stream["length"].to_numpy(), batch_ids)))
        bins = OpenBins(capacity, open_bins)
        bin_ids, offsets = np.array(
            [bins.place(n) for n in stream["length"].to_pylist()]
        ).T
        sequence_ids = bin_ids * n_streams + stream["draw"].to_numpy() % n_streams
        return pa.table(
            {"key": stream["key"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        join_skewed_groups(metadata, duplicate_hashes, ["draw"], "left")
        .select("key", "length", salted_hash.alias("draw"))
        .groupBy(pmod("draw", lit(n_streams)))
        .applyInArrow(pack_stream, "key long, sequence_id long, offset long")
    )
    packed = join_skewed_groups(keyed_pieces.rows, assignments, ["key"], "left")
    return unwrap_rows(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, concatenated ``ids`` and piece ``lengths``."""
    pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id", token_ids.alias("ids"), col("pieces.length").alias("lengths")
        )
    )
