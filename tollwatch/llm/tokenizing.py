"""Tokenize text columns, with a per-task cache that avoids re-encoding repeated words."""

import json
import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tollwatch.llm.buffers import (
    SPACE,
    Ragged,
    hash_spans,
    lengths_to_offsets,
    encode_texts,
)

REMEMBERED_WORDS = 600_000
_WORDS_PER_CALL = 128


class TokenizerFile(NamedTuple):
    """A tokenizer's JSON definition, plus token byte lengths if it supports per-word encoding."""

    definition: str
    token_bytes: np.ndarray | None

    @classmethod
    def read(cls, path: str | Path) -> "TokenizerFile":
        definition = Path(path).read_text(encoding="utf-8")
        return cls(definition, _bytes_per_token(json.loads(definition)))


class TextEncoder:
    """A faster, cached equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across word boundaries, so a text can be split into words
    and their token ids concatenated. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, file: TokenizerFile):
        # Each task has one core, so disable the library's own threading.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(file.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = file.token_bytes
        # The cache holds words, their token ids and a hash index. Entry 0 is the empty word.
        self._words = pa.array([""])
        self._ids = Ragged(np.empty(0, np.uint32), np.zeros(2, np.int64))
        self._by_hash = np.zeros(4 * REMEMBERED_WORDS, np.int32)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, treating nulls as empty strings."""
        data, offsets = encode_texts(texts)
        if self._token_bytes is None:
            return self._encode_each(_build_string_array(data, offsets))
        is_boundary = _find_word_starts(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        cache_indices = self._remember(_build_string_array(data, word_offsets))
        ids = self._ids.take(cache_indices)
        return Ragged(ids.values, ids.offsets[np.searchsorted(word_offsets, offsets)])

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached ``words``, and return the cache index of each word."""
        cache_size = len(self._words)
        if cache_size > REMEMBERED_WORDS:
            # When the cache is full, keep the earliest entries, which tend to be frequent words.
            cache_size = REMEMBERED_WORDS // 2
            self._by_hash[self._by_hash >= cache_size] = 0
        encoded = words.dictionary_encode()
        data, offsets = encode_texts(encoded.dictionary)
        slots = hash_spans(data, offsets[:-1], offsets[1:]) % len(self._by_hash)
        indices = self._by_hash[slots]
        is_new = np.asarray(pc.not_equal(self._words.take(indices), encoded.dictionary))
        new_words = encoded.dictionary.filter(is_new)
        indices[is_new] = self._by_hash[slots[is_new]] = cache_size + np.arange(
            len(new_words)
        )

        new_ids = self._encode_words(new_words)
        ids_end = self._ids.offsets[cache_size]
        self._words = pa.concat_arrays([self._words[:cache_size], new_words])
        self._ids = Ragged(
            np.concatenate([self._ids.values[:ids_end], new_ids.values]),
            np.concatenate([self._ids.offsets[:cache_size], ids_end + new_ids.offsets]),
        )
        return indices[encoded.indices.to_numpy()]

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode words in batches, then use token byte lengths to split the ids by word."""
        data, offsets = encode_texts(words)
        is_batch_start = ~_find_word_starts(data)[offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        ids = self._encode_each(
            _build_string_array(data, offsets[is_batch_start])
        ).values
        return Ragged(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_each(self, texts: pa.Array) -> Ragged:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, np.uint32)
            for text in texts.to_pylist()
        ]
        lengths = [len(text_ids) for text_ids in ids]
        return Ragged(
            np.concatenate([np.empty(0, np.uint32), *ids]), lengths_to_offsets(lengths)
        )


def _build_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer(bounds.astype(np.int32))
    return pa.StringArray.from_buffers(len(bounds) - 1, offsets, pa.py_buffer(data))


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces that start a token: after visible ASCII or before an ASCII letter.

    Other spaces may be inside a whitespace run. The extra last element represents the end offset.
    """
    after_visible = data[:-2] - np.uint8(ord("!")) < 94
    before_letter = (data[2:] | 32) - np.uint8(ord("a")) < 26
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-2] = (data[1:-1] == SPACE) & (after_visible | before_letter)
    return mask


def _bytes_per_token(definition: dict) -> np.ndarray | None:
    """Return each token's byte length, or None if the tokenizer cannot encode word by word."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    if not (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and not any(
            " " in token["content"] or token["content"][0].isalpha() for token in added
        )
    ):
        return None
    length_by_id = {token_id: len(token) for token, token_id in model["vocab"].items()}
    length_by_id |= {token["id"]: len(token["content"].encode()) for token in added}
    lengths = np.zeros(max(length_by_id) + 1, np.int32)
    lengths[list(length_by_id)] = list(length_by_id.values())
    return lengths
