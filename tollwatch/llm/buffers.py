"""Flat NumPy text buffers for vectorized byte and word processing within tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

SPACE = ord(" ")
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 2**20
TALLY_KEYS = 2**20
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def sums(self, terms: np.ndarray, dtype: type) -> np.ndarray:
        """Sum ``terms`` by row. ``terms`` must have one entry per value."""
        totals = np.zeros(len(self.offsets) - 1, dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def where(self, keep: np.ndarray) -> "Ragged":
        """Filter values by the boolean mask ``keep``, preserving all rows."""
        dropped_before = np.searchsorted(np.flatnonzero(~keep), self.offsets)
        return Ragged(self.values[keep], self.offsets - dropped_before)

    def only(self, indices: np.ndarray) -> "Ragged":
        """Select values at ascending ``indices``; faster than ``where`` for sparse selections."""
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, rows: np.ndarray) -> "Ragged":
        starts = self.offsets[rows]
        indices = ragged_ranges(starts, self.offsets[rows + 1] - starts)
        return Ragged(self.values[indices.values], indices.offsets)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> Ragged:
    """Build a ragged array whose row ``i`` is ``range(starts[i], starts[i] + lengths[i])``."""
    offsets = lengths_to_offsets(lengths)
    return Ragged(
        np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1]), offsets
    )


def matrix_to_arrow(matrix: np.ndarray) -> pa.ListArray:
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def matrix_from_arrow(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return np.asarray(pc.list_flatten(column)).reshape(len(column), -1)


def to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize a column of non-zero vectors in double precision."""
    vectors = matrix_from_arrow(column).astype(np.float64)
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``size`` bytes each, to bound a task's memory usage."""
    row_overhead = 256
    byte_offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + row_overhead
    )[:-1]
    starts = np.flatnonzero(np.diff(byte_offsets // size, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``slice_by_bytes`` to its ``text`` column."""
    return (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"], size)
    )


def encode_texts(texts: pa.Array, prefix: bytes = b"", suffix: bytes = b"") -> Ragged:
    """Encode each text as UTF-8 between ``prefix`` and ``suffix``, treating null as empty."""
    joined = pc.binary_join_element_wise(
        prefix, texts.cast("binary").fill_null(b""), suffix, b""
    )
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(joined) + 1).astype(np.int64)
    return Ragged(np.frombuffer(data, np.uint8, offsets[-1]), offsets)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | (data - np.uint8(ord("\t")) < 5)


def hash_words(texts: pa.Array, suffix: bytes = b"") -> Ragged:
    """Compute a 64-bit hash for each word of each text, after ASCII lowercasing."""
    data, offsets = encode_texts(texts, b" ", suffix + b" ")
    space_mask = is_space(data)
    starts, ends = (
        (np.flatnonzero(space_mask[1:] != space_mask[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    return Ragged(
        hash_spans(lower_ascii(data), starts, ends), np.searchsorted(starts, offsets)
    )


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum the hashes of a span's eight-byte blocks, each salted with its distance from the end."""
    windows = eight_byte_windows(data)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        block = windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(mix64(block) + remaining.view(np.uint64) * GOLDEN_RATIO_64)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    blocks = ragged_ranges(1, (lengths[long_spans] - 1) // 8)
    span_ids = long_spans[blocks.owners()]
    block_offsets = 8 * blocks.values
    tail_hashes = hash_blocks(
        starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets
    )
    hashes[long_spans] += blocks.sums(tail_hashes, np.uint64)
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


class Chunks(NamedTuple):
    """Fixed-width text chunks: source row indices, padded content and unpadded lengths."""

    owners: np.ndarray
    content: np.ndarray
    lengths: np.ndarray


def chunk_texts(
    texts: Ragged, width: int, overlap: int, fill: int, limit: int
) -> Iterator[Chunks]:
    """Split each text into one or more chunks, yielded in order in batches of up to ``limit``."""
    stride = width - overlap
    chunk_indices = ragged_ranges(
        0, np.maximum(-((overlap - texts.lengths) // stride), 1)
    )
    row_ids = chunk_indices.owners()
    starts = texts.offsets[row_ids] + chunk_indices.values * stride
    lengths = np.minimum(texts.offsets[row_ids + 1] - starts, width)
    windows = sliding_window_view(np.pad(texts.values, (0, width)), width)
    columns = np.arange(width, dtype=np.int16)
    for batch_start in range(0, len(row_ids), limit):
        batch_slice = slice(batch_start, batch_start + limit)
        content = windows[starts[batch_slice]]
        content[columns >= lengths[batch_slice, None].astype(np.int16)] = fill
        yield Chunks(row_ids[batch_slice], content, lengths[batch_slice])


def count_keys(
    key_batches: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial (keys, counts) aggregates within a task, flushing at ``TALLY_KEYS`` keys."""
    keys = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for batch in key_batches:
        batch_keys, batch_counts = np.unique(batch.view(np.int64), return_counts=True)
        indices, found = search_sorted_keys(keys, batch_keys)
        counts[indices[found]] += batch_counts[found]
        keys = np.insert(keys, indices[~found], batch_keys[~found])
        counts = np.insert(counts, indices[~found], batch_counts[~found])
        if len(keys) >= TALLY_KEYS:
            yield keys, counts
            keys, counts = keys[:0], counts[:0]
    yield keys, counts


def search_sorted_keys(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query key's index or insertion point, and a mask of the keys that were found."""
    indices = np.searchsorted(sorted_keys, query_keys)
    if not len(sorted_keys):
        return indices, np.zeros(len(query_keys), bool)
    return indices, sorted_keys.take(indices, mode="clip") == query_keys
