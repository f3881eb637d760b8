"""A small byte-level convolutional network with backpropagation, implemented in NumPy.

Each text is split into overlapping chunks, whose bytes are embedded, convolved and max-pooled. The
mean and the maximum over all chunks feed one logistic unit, so the model can detect both pervasive
and localized defects.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tollwatch.llm.buffers import (
    Chunks,
    Ragged,
    chunk_texts,
    eight_byte_windows,
    ragged_ranges,
    encode_texts,
)

CHUNK_BYTES = 256
FILTER_BYTES = 16
STRIDE = 4
FILTERS = 32
CHANNELS = 8
# A byte is flagged as a repeat if the 4-gram starting at it also starts up to this many bytes back.
REPEAT_LOOKBACK = 24
STEP_BYTES = 16_384
_PADDING = 512
_CHUNKS_PER_BATCH = 32


class ByteNetwork(NamedTuple):
    """Model weights. A byte's input vector is its ``embedding`` row, plus ``echo`` for repeats."""

    embedding: np.ndarray
    echo: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, rng: np.random.Generator, prior: float) -> "ByteNetwork":
        """Initialize random filters and an output layer that predicts ``prior`` for every text."""
        fan_in = FILTER_BYTES * CHANNELS
        weights = (
            rng.normal(0, 0.5, (256, CHANNELS)),
            rng.normal(0, 0.5, CHANNELS),
            rng.normal(0, fan_in**-0.5, (fan_in, FILTERS)),
            np.zeros(FILTERS),
            np.zeros((2, FILTERS)),
            np.log([prior / (1 - prior)]),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    def predict(self, symbols: Ragged) -> np.ndarray:
        """Predict one probability per text from the output of ``encode_symbols``."""
        table = self._table()
        batch_outputs = [
            (
                chunks.owners,
                self._responses(table, _convolution_windows(chunks)).max(axis=0),
                chunks.lengths,
            )
            for chunks in _chunk_symbols(symbols, _CHUNKS_PER_BATCH)
        ]
        return self._combine(*map(np.concatenate, zip(*batch_outputs))).probability

    def gradient(self, symbols: Ragged, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss."""
        (chunks,) = _chunk_symbols(symbols, len(symbols.values) + len(labels))
        table = self._table()
        windows = _convolution_windows(chunks)
        row_ids = chunks.owners
        feature_maps = self._responses(table, windows)
        state = self._combine(row_ids, feature_maps.max(axis=0), chunks.lengths)

        grad_logits = (state.probability - labels) / len(labels)
        is_max = state.pooled == state.peak[row_ids]
        tie_counts = np.add.reduceat(is_max, state.firsts, dtype=np.int64)[row_ids]
        grad_pooled = (
            state.share * self.output[0] + is_max / tie_counts * self.output[1]
        )
        grad_pooled = (
            grad_pooled * grad_logits[row_ids, None] * (state.pooled > 0)
        ).T.astype(table.dtype)

        # Max pooling backpropagates only to the argmax window: one per filter and chunk.
        max_windows = windows[feature_maps.argmax(axis=0).T, np.arange(len(row_ids))]
        inputs = table.take(max_windows, axis=0).reshape(FILTERS, len(row_ids), -1)
        taps = np.arange(FILTERS * FILTER_BYTES).reshape(FILTERS, 1, FILTER_BYTES)
        grad_taps = np.bincount(
            (max_windows.astype(np.int64) * taps.size + taps).ravel(),
            np.repeat(grad_pooled.ravel(), FILTER_BYTES),
            len(table) * taps.size,
        )
        grad_table = grad_taps.reshape(len(table), -1) @ self.filters.T.reshape(
            taps.size, CHANNELS
        )
        return ByteNetwork(
            embedding=grad_table[:256] + grad_table[256:_PADDING],
            echo=grad_table[256:_PADDING].sum(axis=0),
            filters=np.einsum("fc,fci->if", grad_pooled, inputs),
            filter_bias=grad_pooled.sum(axis=1),
            output=np.stack([grad_logits @ state.mean, grad_logits @ state.peak]),
            output_bias=grad_logits.sum(keepdims=True),
        )

    def _table(self) -> np.ndarray:
        return np.vstack([self.embedding, self.embedding + self.echo, 0 * self.echo])

    def _responses(self, table: np.ndarray, windows: np.ndarray) -> np.ndarray:
        inputs = table.take(windows, axis=0).reshape(-1, FILTER_BYTES * CHANNELS)
        return (inputs @ self.filters).reshape(*windows.shape[:2], FILTERS)

    def _combine(
        self, row_ids: np.ndarray, maxima: np.ndarray, lengths: np.ndarray
    ) -> "_Combined":
        pooled = np.maximum(maxima + self.filter_bias, 0)
        row_starts = np.flatnonzero(np.diff(row_ids, prepend=-1))
        chunk_weights = (
            lengths / np.maximum(np.add.reduceat(lengths, row_starts), 1)[row_ids]
        )[:, None]
        row_mean = np.add.reduceat(pooled * chunk_weights, row_starts)
        row_max = np.maximum.reduceat(pooled, row_starts)
        logits = (row_mean * self.output[0] + row_max * self.output[1]).sum(
            axis=1
        ) + self.output_bias
        return _Combined(
            pooled,
            row_starts,
            chunk_weights,
            row_mean,
            row_max,
            np.exp(-np.logaddexp(0, -logits)),
        )


class _Combined(NamedTuple):
    pooled: np.ndarray
    firsts: np.ndarray
    share: np.ndarray
    mean: np.ndarray
    peak: np.ndarray
    probability: np.ndarray


def encode_symbols(texts: pa.Array) -> Ragged:
    """Encode texts as byte values, adding 256 to repeats to expose repetition in any script."""
    data, offsets = encode_texts(texts, suffix=b"\xff" * REPEAT_LOOKBACK)
    ngrams = eight_byte_windows(data).astype(np.uint32)
    is_repeat = np.zeros(len(data), bool)
    for distance in range(1, REPEAT_LOOKBACK + 1):
        is_repeat[distance:] |= ngrams[distance:] == ngrams[:-distance]
    is_text = np.ones(len(data), bool)
    is_text[
        ragged_ranges(
            offsets[1:] - REPEAT_LOOKBACK, np.full(len(texts), REPEAT_LOOKBACK)
        ).values
    ] = False
    return Ragged(data + is_repeat * np.uint16(256), offsets).where(is_text)


def train(texts: list[bytes], labels: np.ndarray, steps: int, seed: int) -> ByteNetwork:
    """Train using Adam with weight decay, a batch size of 32 and a decaying learning rate.

    Long texts are randomly cropped each time they are sampled, to bound memory usage per step.
    """
    rng = np.random.default_rng(seed)

    def random_crop(text: bytes) -> bytes:
        start = rng.integers(max(len(text) - STEP_BYTES, 0) + 1)
        return text[start : start + STEP_BYTES]

    network = ByteNetwork.initial(rng, prior=(labels.sum() + 1) / (len(labels) + 2))
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in network]
    for step in range(1, steps + 1) if len(labels) else ():
        batch = rng.integers(len(labels), size=32)
        symbols = encode_symbols(pa.array([random_crop(texts[row]) for row in batch]))
        grads = network.gradient(symbols, labels[batch])
        learning_rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for param, grad, (exp_avg, exp_avg_sq) in zip(network, grads, moments):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            update = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6)
            )
            param -= learning_rate * (update + 0.05 * param)
    return network


def _chunk_symbols(symbols: Ragged, batch_size: int) -> Iterator[Chunks]:
    return chunk_texts(symbols, CHUNK_BYTES, FILTER_BYTES, _PADDING, batch_size)


def _convolution_windows(chunks: Chunks) -> np.ndarray:
    """Return the symbols in each convolution window, with shape (position, chunk, tap)."""
    windows = sliding_window_view(chunks.content, FILTER_BYTES, axis=1)[:, ::STRIDE]
    return windows.transpose(1, 0, 2)
