"""Tokenisation with a public byte-level BPE vocabulary in tiktoken format."""

from __future__ import annotations

import base64
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from candlemill.llm.arrays import lengths_to_bounds, iter_texts

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# GPT-2 pre-tokenisation pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# SPLIT_PATTERN starts a new token at every space followed by non-whitespace. Text that contains only such spaces
# can be tokenised word by word, encoding each distinct word once.
IRREGULAR_SPACE = r" (?:[\s\x0B\x{85}\p{Z}]|$)"
WORD_START = re.compile(r"(?= [^\s]| [\x1c-\x1f])")
# Tokenizer run time and stack usage scale poorly on unbroken character runs, so longer runs are encoded in chunks.
MAX_RUN_LENGTH = 10_000
SLICE_BYTES = 16 << 20


class Tokenizer:
    """BPE tokenizer. The vocabulary is loaded on the driver, by default from the `TOKENIZER_DIR` directory."""

    def __init__(self, path: str | None = None):
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self.padding_id = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def ids(self, text_column: str) -> Column:
        """Return the token IDs of `text_column`. Null text yields an empty array."""

        def encode(texts: pa.Array) -> pa.Array:
            return pa.array(
                [np.array(self.encode(text), np.int32) for text in iter_texts(texts)],
                pa.list_(pa.int32()),
            )

        return arrow_udf(encode, "array<int>")(text_column)

    def lengths(self, text_column: str) -> Column:
        """Return the token count of `text_column`. Several times faster than taking the size of `ids`."""

        def count(texts: pa.Array) -> pa.Array:
            texts = texts.fill_null("")
            slice_ids = (
                lengths_to_bounds(pc.binary_length(texts).to_numpy())[:-1]
                // SLICE_BYTES
            )
            bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(texts)]
            counts = [
                self._count(texts[start:end]) for start, end in zip(bounds, bounds[1:])
            ]
            return pa.array(np.concatenate([np.empty(0, np.int64), *counts]))

        return arrow_udf(count, "long")(make_valid_utf8(text_column))

    def encode(self, text: str) -> list[int]:
        if len(text) <= MAX_RUN_LENGTH:
            return self._encoding.encode_ordinary(text)
        words = WORD_START.split(text)
        chunks = (
            word[i : i + MAX_RUN_LENGTH]
            for word in words
            for i in range(0, len(word), MAX_RUN_LENGTH)
        )
        return [
            token for chunk in chunks for token in self._encoding.encode_ordinary(chunk)
        ]

    def _count(self, texts: pa.Array) -> np.ndarray:
        is_irregular = pc.match_substring_regex(texts, IRREGULAR_SPACE)
        words = pc.split_pattern(pc.if_else(is_irregular, "", texts), " ")
        dict_encoded = words.values.dictionary_encode()
        counts = np.array(
            [
                len(self.encode(f" {word}"))
                for word in dict_encoded.dictionary.to_pylist()
            ],
            np.int32,
        )
        prefix_sums = lengths_to_bounds(counts[dict_encoded.indices.to_numpy()])
        offsets = words.offsets.to_numpy()
        # Encode first words separately because they have no leading space. Irregular text counts as one first word.
        first_words = pc.if_else(
            is_irregular, texts, pc.list_element(words, 0)
        ).to_pylist()
        return (
            prefix_sums[offsets[1:]]
            - prefix_sums[offsets[:-1] + 1]
            + [len(self.encode(word)) for word in first_words]
        )
