"""Batch tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from standledger.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    lengths_to_offsets,
    reduce_segments,
)
from standledger.llm.text import iter_text_chunks

#: Number of distinct words at which a worker's token ID cache stops growing.
WORD_CACHE_SIZE = 500_000

_WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class Encoder:
    """Encode texts to token IDs without adding special tokens.

    A byte-level tokenizer never merges across the start of whitespace, or a letter with a period
    or comma. Its input is split at those boundaries so each distinct word is tokenized only once.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        if not self._is_byte_level:
            id_lists = pa.array(map(self._ids_of, texts.to_pylist()), self._ids.type)
            return id_lists.flatten().to_numpy(), pc.list_value_length(
                id_lists
            ).to_numpy().astype(int)
        words, word_counts = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        id_lists = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        token_counts = pc.list_value_length(id_lists).to_numpy().astype(np.int64)
        return id_lists.flatten().to_numpy(), reduce_segments(
            np.add, token_counts, word_counts
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _is_byte_level(self) -> bool:
        """Whether tokens map to fixed bytes and words are split by the default ByteLevel regex."""
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        return (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or re.search(r"[\s.,]", token["content"])
                for token in config["added_tokens"]
            )
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return byte_lengths

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _recall(self, words: pa.StringArray) -> pa.ListArray:
        """Look up the token IDs of distinct words, tokenizing any cache misses.

        The cache never evicts: it keeps the words seen first, which include the common ones.
        """
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._ids, *map(self._tokenize, iter_text_chunks(misses, 1 << 17))]
        )
        if len(self._words) < WORD_CACHE_SIZE:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(cache_indices)

    def _tokenize(self, words: pa.StringArray) -> pa.ListArray:
        """Tokenize words that are safe to concatenate in one call, and the rest individually."""
        data, lengths = flatten_bytes(words)
        offsets = lengths_to_offsets(lengths)
        can_concat = _WHITE_SPACE[data[offsets[:-1]]] & _ends_with_non_whitespace(
            data, offsets[1:]
        )
        ids = np.array(
            self._ids_of(data[np.repeat(can_concat, lengths)].tobytes().decode()), "u4"
        )
        boundaries = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(lengths[can_concat]),
        )
        fallback_ids = pa.array(
            map(self._ids_of, words.filter(~can_concat).to_pylist()), self._ids.type
        )
        order = np.argsort(np.argsort(~can_concat, stable=True))
        return pa.concat_arrays(
            [to_list_array(ids, np.diff(boundaries)), fallback_ids]
        ).take(order)


def _ends_with_non_whitespace(data: np.ndarray, end_offsets: np.ndarray) -> np.ndarray:
    """Check whether the character before each offset is in U+0021-007F or U+00C0-07FF.

    Neither range contains whitespace.
    """
    last_byte = data[end_offsets - 1]
    lead_byte = data.take(end_offsets - 2, mode="clip")
    return (last_byte > 0x20) & (
        (last_byte < 0x80) | ((lead_byte >= 0xC3) & (lead_byte <= 0xDF))
    )


def _pretokenize(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    data, lengths = flatten_bytes(texts)
    space_candidates = np.flatnonzero(data <= 0x20)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_candidates] = _WHITE_SPACE[
        data[space_candidates]
    ] & _ends_with_non_whitespace(data, space_candidates)
    punct_offsets = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punct_offsets] = (data[punct_offsets - 1] >= ord("a")) & (
        data[punct_offsets - 1] <= ord("z")
    )
    is_boundary[lengths_to_offsets(lengths)] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary_array(data, np.diff(boundaries)).view(pa.string())
    return words, np.diff(np.searchsorted(boundaries, lengths_to_offsets(lengths)))
