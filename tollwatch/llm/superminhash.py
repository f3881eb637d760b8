"""Shingling, SuperMinHash signatures, and exact Jaccard comparison of the sets within a tile.

See Ertl, "SuperMinHash - A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tollwatch.llm.buffers import (
    GOLDEN_RATIO_64,
    Ragged,
    mix64,
    ragged_ranges,
    hash_words,
)
from tollwatch.llm.union_find import DisjointSets

_UNSET = np.iinfo(np.uint64).max


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the distinct 64-bit hashes of each text's ``width``-word shingles, in ascending order.

    A text with fewer than ``width`` words produces one shingle. A text with no words produces none.
    """
    words = hash_words(texts)
    counts = np.minimum(words.lengths, np.maximum(words.lengths - width + 1, 1))
    # Zero-pad each text so that short texts still fill a shingle.
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width), 0)
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for i in range(width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded[i : i + len(window_hashes)]
    starts, offsets = ragged_ranges(
        words.offsets[:-1] + width * np.arange(len(counts)), counts
    )
    hashes = mix64(window_hashes[starts])
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return Ragged(hashes, offsets).where(is_first)


def compute_signatures(sets: Ragged, length: int) -> np.ndarray:
    """Compute one signature row per set. Slots match with probability equal to the Jaccard index.

    Each element permutes the slots and generates the value ``rank + fraction`` for the slot at each
    rank; every slot keeps its minimum. An element ranks first in only one slot, which gives lower
    variance than independent hashes. All elements advance one Fisher-Yates step at a time, and a
    set stops early once its slots are filled, because higher ranks cannot lower a minimum.
    """
    signatures = np.full((len(sets.lengths), length), _UNSET)
    salts = _generate_salts(length)
    unfinished = sets.lengths > 0

    def draw_candidates(
        elements: np.ndarray, rank: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each element's swap index and candidate value for ``rank``."""
        hashes = mix64(elements + salts[rank])
        swap_indices = rank + ((hashes >> 32) * (length - rank) >> 32).view(np.int64)
        return swap_indices, hashes & 0xFFFFFFFF | rank << 32

    def update_slots(
        set_ids: np.ndarray, slots: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Update the slot minima and return a mask of elements whose set still has an empty slot."""
        np.minimum.at(signatures.ravel(), set_ids * length + slots, candidates)
        unfinished[unfinished] = signatures[unfinished].max(axis=1) == _UNSET
        return unfinished[set_ids]

    # Large sets finish after the first rank, so only elements of small sets need a permutation.
    set_ids, (swap_indices, candidates) = sets.owners(), draw_candidates(sets.values, 0)
    is_active = update_slots(set_ids, swap_indices, candidates)
    elements, set_ids = sets.values[is_active], set_ids[is_active]
    permutations = np.tile(
        np.arange(length, dtype=np.min_scalar_type(length)), len(set_ids)
    )
    offsets = np.arange(len(set_ids)) * length
    permutations[offsets + swap_indices[is_active]] = 0
    for rank in range(1, length):
        if not len(elements):
            break
        swap_indices, candidates = draw_candidates(elements, rank)
        is_active = update_slots(
            set_ids, permutations[offsets + swap_indices], candidates
        )
        permutations[offsets + swap_indices] = permutations[offsets + rank]
        elements, set_ids, offsets = (
            elements[is_active],
            set_ids[is_active],
            offsets[is_active],
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a signed 64-bit LSH bucket key per set and band, salted to keep bands separate."""
    salted = mix64(signatures + _generate_salts(signatures.shape[1]))
    return salted.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)


def compute_fingerprints(sets: Ragged) -> pa.Array:
    """Return a 16-byte fingerprint per set. Equal sets have equal fingerprints."""
    halves = [
        sets.sums(terms, np.uint64) for terms in (sets.values, mix64(sets.values))
    ]
    buffer = pa.py_buffer(np.column_stack(halves))
    return pa.Array.from_buffers(pa.binary(16), len(halves[0]), [None, buffer]).cast(
        "binary"
    )


def union_similar_sets(sets: Ragged, threshold: Fraction, groups: DisjointSets) -> None:
    """Merge the groups of all sets whose exact Jaccard index is at least ``threshold``.

    Sets already in the same group are not compared, so near-duplicates cost about one pass.
    """
    sizes = sets.lengths
    membership = _build_shared_element_matrix(sets)
    set_ids = np.arange(len(sizes))
    for set_id in set_ids[:-1]:
        roots = groups.find(set_ids[set_id:])
        candidates = set_ids[set_id:][roots != roots[0]]
        nonzero_cols = np.flatnonzero(membership[set_id])
        overlap = (
            membership[np.ix_(candidates, nonzero_cols)]
            & membership[set_id, nonzero_cols]
        )
        intersection = np.bitwise_count(overlap).sum(axis=1, dtype=np.int64)
        union = sizes[set_id] + sizes[candidates] - intersection
        groups.unite(
            set_id,
            candidates[
                intersection * threshold.denominator >= union * threshold.numerator
            ],
        )


def _build_shared_element_matrix(sets: Ragged) -> np.ndarray:
    """Build a bit matrix with a row per set and a column per element found in two or more sets."""
    _, element_ids, set_counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = set_counts > 1
    column = (np.cumsum(is_shared) - 1)[element_ids][is_shared[element_ids]]
    bits = np.zeros((len(sets.lengths), is_shared.sum() // 64 + 1), np.uint64)
    flat_indices = sets.owners()[is_shared[element_ids]] * bits.shape[1] + column // 64
    np.add.at(
        bits.ravel(), flat_indices, np.uint64(1) << (column % 64).astype(np.uint64)
    )
    return bits


def _generate_salts(count: int) -> np.ndarray:
    return np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64
