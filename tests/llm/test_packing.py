import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    create_corpus_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tollwatch.llm import tokenizing
from tollwatch.llm.best_fit import OpenBins
from tollwatch.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tollwatch.llm.tables import default_tokenizer_file

FRAGMENTS = [
    *" " * 8,
    *"\n\t\xa0 \x85\0'.7é語😀a",
    "'s",
    "the",
    "Word",
    "<|endoftext|>",
]


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    """Return the bin count for offline best-fit decreasing with no limit on open bins."""
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        if best_load := max(
            (load for load in bin_loads if load + length <= capacity), default=0
        ):
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return len(bin_loads)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 500)
    tokenizer_file = tokenizing.TokenizerFile.read(
        Path(default_tokenizer_file()).with_name(name)
    )
    encoder = tokenizing.TextEncoder(tokenizer_file)
    tokenizer = Tokenizer.from_str(tokenizer_file.definition)
    rng = random.Random(0)
    batches = [[None], ["", " "]] + [
        ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(150)]
        for _ in range(20)
    ]
    for texts in batches:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 4))
def test_bin_placement_matches_brute_force_best_fit(lengths, max_open_bins):
    bins, bin_loads, end_offsets = OpenBins(20, max_open_bins), [], defaultdict(int)
    for length in lengths:
        best_load = max((load for load in bin_loads if load + length <= 20), default=0)
        if best_load:
            bin_loads.remove(best_load)
        if best_load + length < 20:
            bin_loads = [*sorted(bin_loads)[: max_open_bins - 1], best_load + length]
        bin_id, offset = bins.place(length)
        assert offset == best_load == end_offsets[bin_id]
        end_offsets[bin_id] += length


def test_edge_case_rows_round_trip_through_packing(spark):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, " a" * 63),
        (3, " a" * 64),
        (4, " a" * 127),
    ]
    rows += [(5, generate_text(20_000, 1)), *300 * [(6, generate_text(7, 2))]]
    rows += [(seed, generate_text(seed % 23, seed)) for seed in range(10, 400)]
    expected_pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(range(len(ids), 0, -64)[::-1]):
            expected_pieces.append(
                (doc_id, piece, max(end - 64, 0), ids[max(end - 64, 0) : end])
            )

    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(create_corpus_df(spark, rows)),
        default_tokenizer_file(),
        64,
    )
    packed_df = pack_pieces(pieces_df, capacity=64, open_bins=32, stream_pieces=500)
    sequences = dict(
        collect_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    placements = collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    )
    assert sort_rows(expected_pieces) == sort_rows(
        (
            *piece,
            np.frombuffer(sequences[sequence_id], "<u4", length, 4 * offset).tolist(),
        )
        for *piece, sequence_id, offset, length in placements
    )
    token_count = sum(len(piece[3]) for piece in expected_pieces)
    assert sum(map(len, sequences.values())) == 4 * token_count
    assert max(map(len, sequences.values())) == 4 * 64
    assert len(sequences) <= 1.03 * best_fit_decreasing(
        [len(piece[3]) for piece in expected_pieces], 64
    )
