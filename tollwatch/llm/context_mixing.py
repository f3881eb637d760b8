"""Bit-level text prediction from hashed contexts with a gated logistic mixer, in NumPy.

Six predictors, with contexts of zero to five bytes, count how often the next bit was 0 or 1. A
mixer computes a weighted sum of their log odds, with a gate selecting the weight set based on the
context counts. An adaptive probability map (APM) then refines the sum. See Mahoney, "Adaptive
Weighing of Context Models for Lossless Data Compression" (2005).

An *n-gram* here is a byte and the five preceding bytes, packed into a little-endian integer.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tollwatch.llm import buffers
from tollwatch.llm.buffers import Ragged, search_sorted_keys, mix64

CONTEXT_BYTES = 5
# Terminates every text. This byte never occurs in valid UTF-8.
END_MARKER = b"\xff"
SYMBOL_MASK = 0xFF << 8 * CONTEXT_BYTES

_NUM_ORDERS = CONTEXT_BYTES + 1
_NUM_GATES = (_NUM_ORDERS + 1) * 8 * 4
_MIXER_SIZE = (_NUM_ORDERS + 1) * _NUM_GATES
_MAP_MAX_LOGIT = 12
_MAP_POINTS = 2 * _MAP_MAX_LOGIT + 2
_BIT_SHIFTS = np.arange(7, -1, -1)[:, None]


def context_mask(order: int) -> int:
    """Return the bitmask for the ``order`` bytes preceding an n-gram's last byte."""
    return (256**order - 1) << 8 * (CONTEXT_BYTES - order)


def read_grams(texts: pa.Array) -> Ragged:
    """Extract one n-gram per byte of each normalized text.

    Words are ASCII-lowercased and followed by a single space, and ``END_MARKER`` ends each text.
    """
    data, offsets = buffers.encode_texts(texts, b" " * CONTEXT_BYTES, b" " + END_MARKER)
    pad_lengths = np.full(len(texts), CONTEXT_BYTES)
    space_mask = buffers.is_space(data)
    keep = ~(space_mask & np.roll(space_mask, 1))
    keep[buffers.ragged_ranges(offsets[:-1], pad_lengths).values] = True
    normalized = np.maximum(
        buffers.lower_ascii(data), space_mask * np.uint8(buffers.SPACE)
    )
    data, offsets = Ragged(normalized, offsets).where(keep)
    is_complete = np.ones(len(data), bool)
    is_complete[
        buffers.ragged_ranges(offsets[1:] - CONTEXT_BYTES, pad_lengths).values
    ] = False
    ngrams = buffers.eight_byte_windows(data) & 256**_NUM_ORDERS - 1
    return Ragged(ngrams.view(np.int64), offsets).where(is_complete)


class Predictor(NamedTuple):
    """Next-symbol counts for each context of ``order`` bytes.

    A byte is predicted as two nibbles, and the first is part of the second's context. ``hashes``
    holds the sorted context hashes. For each, ``sums`` holds the cumulative counts of the 16
    nibbles, from which bit counts are derived. Its last row is all zeros, for unseen contexts.
    """

    order: int
    hashes: np.ndarray
    sums: np.ndarray

    @classmethod
    def count(cls, order: int, ngrams: np.ndarray, counts: np.ndarray) -> "Predictor":
        contexts, nibbles = _nibbles_in_context(ngrams, order)
        hashes, rows = np.unique(contexts.ravel(), return_inverse=True)
        flat_counts = np.bincount(
            16 * rows + nibbles.ravel(), np.tile(counts, 2), 16 * len(hashes)
        )
        nibble_counts = flat_counts.reshape(-1, 16)
        # Scale large counts to fit in 16 bits, rounding up so that non-zero counts stay non-zero.
        scale = np.minimum(1, 65_000 / nibble_counts.sum(axis=1, keepdims=True))
        sums = (
            np.ceil(nibble_counts * scale)
            .astype(np.uint16)
            .cumsum(axis=1, dtype=np.uint16)
        )
        return cls(order, hashes, np.pad(sums, ((0, 1), (1, 0))))

    def bit_counts(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the 0 and 1 counts for each bit of the last byte, with shape (2, 8, n-grams)."""
        contexts, nibbles = _nibbles_in_context(ngrams, self.order)
        rows, found = search_sorted_keys(self.hashes, contexts.ravel())
        indices = 17 * np.where(found, rows, len(self.hashes)).reshape(contexts.shape)
        counts = np.empty((2, 2, 4, len(ngrams)), np.float32)
        for bit, step in enumerate((8, 4, 2, 1)):
            low, middle, high = (self.sums.take(indices + step * n) for n in range(3))
            counts[:, :, bit] = middle - low, high - middle
            indices += nibbles & step
        return counts.reshape(2, 8, len(ngrams))


def _nibbles_in_context(
    ngrams: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    high, low = np.divmod(ngrams >> 8 * CONTEXT_BYTES, 16)
    prefix = (ngrams & context_mask(order)) << 5
    contexts = np.stack([prefix, prefix | 16 | high])
    return mix64(contexts.view(np.uint64)), np.stack([high, low])


def initial_weights() -> np.ndarray:
    """Return uniform predictor weights and zero APM corrections."""
    weights = np.zeros(_MIXER_SIZE + 256 * _MAP_POINTS, np.float32)
    weights[: _NUM_ORDERS * _NUM_GATES] = 0.25
    return weights


class _Prediction(NamedTuple):
    bits: np.ndarray
    inputs: np.ndarray
    weight_places: np.ndarray
    mixed: np.ndarray
    map_places: np.ndarray
    map_shares: np.ndarray
    refined: np.ndarray


class ContextMixer(NamedTuple):
    """One predictor per order, plus ``weights``: the mixer's weight sets, then APM corrections."""

    predictors: list[Predictor]
    weights: np.ndarray

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each n-gram."""
        lengths = np.empty(len(ngrams), np.float32)
        for start in range(0, len(ngrams), 2048):
            pred = self._predict(ngrams[start : start + 2048], leave_out=False)
            error_logits = np.minimum(pred.refined * (1 - 2 * pred.bits), 60)
            lengths[start : start + 2048] = sum(np.log2(1 + np.exp(error_logits)))
        return lengths

    def learn(self, ngrams: np.ndarray, sample_weights: np.ndarray) -> np.ndarray:
        """Update the weights in place with one online AdaGrad pass over ``ngrams``.

        The predictors were fitted on these n-grams, so leave-one-out counts are used to avoid
        overfitting to the longest context. Returns the sum of squared gradients for each weight.
        """
        weights = self.weights
        grad_sq_sum = np.zeros(len(self.weights))
        batch_size = min(max(len(ngrams) // 1000, 16), 256)
        for start in range(0, len(ngrams), batch_size):
            pred = self._predict(ngrams[start : start + batch_size], leave_out=True)
            batch_weights = sample_weights[start : start + batch_size]
            mixer_grads = (
                (_sigmoid(pred.mixed) - pred.bits) * batch_weights * pred.inputs
            )
            map_grads = (
                (_sigmoid(pred.refined) - pred.bits) * batch_weights * pred.map_shares
            )
            grads = np.bincount(
                pred.weight_places.ravel(), mixer_grads.ravel(), len(weights)
            )
            grads += np.bincount(
                pred.map_places.ravel(), map_grads.ravel(), len(weights)
            )
            grad_sq_sum += grads**2
            weights -= 0.08 * grads / np.sqrt(grad_sq_sum + 1)
        return grad_sq_sum

    def _predict(self, ngrams: np.ndarray, leave_out: bool) -> _Prediction:
        symbols = ngrams >> 8 * CONTEXT_BYTES
        bits = (symbols >> _BIT_SHIFTS & 1).astype(np.float32)
        zeros, ones = np.stack(
            [predictor.bit_counts(ngrams) for predictor in self.predictors], axis=1
        )
        if leave_out:
            zeros = np.maximum(zeros - (1 - bits), 0)
            ones = np.maximum(ones - bits, 0)
        inputs = np.ones((_NUM_ORDERS + 1, *bits.shape), np.float32)
        np.log((ones + 0.3) / (zeros + 0.3), out=inputs[:-1])
        weight_indices = (
            _select_gate(zeros, ones)
            + _NUM_GATES * np.arange(_NUM_ORDERS + 1)[:, None, None]
        )
        mixed = sum(self.weights.take(weight_indices) * inputs)

        position = np.clip(mixed, -_MAP_MAX_LOGIT, _MAP_MAX_LOGIT) + _MAP_MAX_LOGIT
        bucket = np.floor(position)
        bit_prefix = (symbols | 256) >> _BIT_SHIFTS + 1
        lower_index = _MIXER_SIZE + bit_prefix * _MAP_POINTS + bucket.astype(np.int64)
        map_indices = np.stack([lower_index, lower_index + 1])
        interp_weights = np.stack([1 - (position - bucket), position - bucket])
        refined = mixed + sum(self.weights.take(map_indices) * interp_weights)
        return _Prediction(
            bits, inputs, weight_indices, mixed, map_indices, interp_weights, refined
        )


def _select_gate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Select the mixer's weight set.

    The choice depends on the number of matched contexts, their minimum count, and how many of them
    are deterministic.
    """
    totals = zeros + ones
    num_matched = (totals > 0).sum(axis=0, dtype=np.uint8)
    min_count = np.minimum((totals + (totals == 0) * np.float32(128)).min(axis=0), 128)
    num_deterministic = num_matched - (zeros * ones > 0).sum(axis=0, dtype=np.uint8)
    return (num_matched * 8 + np.log2(min_count).astype(np.int64)) * 4 + np.minimum(
        num_deterministic, 3
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
