"""Tokenization and token counting with a byte-pair encoding (BPE) vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tidyledger.llm.batches import split_batches

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for byte-level BPE. Merges apply only within each match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in the length of a pre-token, so longer runs are split first.
_MAX_RUN_LENGTH = 1000
_LONG_RUN_PATTERN = re.compile(rf"(\S{{{_MAX_RUN_LENGTH}}}|\s{{{_MAX_RUN_LENGTH}}})")
_SPACE_WITHOUT_WORD_PATTERN = r" ([\s\v\x{1c}-\x{1f}\x{85}\pZ]|$)"
_BATCH_BYTES = 5 << 20


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer backed by a tiktoken rank file, which is serialized with tasks so executors need no local copy."""

    rank_file: bytes = field(repr=False)

    @classmethod
    def from_file(cls, path: str | None = None) -> Tokenizer:
        """Load the vocabulary from `path`, defaulting to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )

    def encoding(self) -> tiktoken.Encoding:
        """Build the tiktoken encoding. It defines no special tokens, so their names are encoded as ordinary text."""
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.rank_file.splitlines())
        }
        return tiktoken.Encoding(
            "vocabulary",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def token_ids(self, text_col: str) -> Column:
        """Return the token ids for `text_col`. Null text yields an empty array."""

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = self.encoding()
            for texts in batches:
                yield pa.array(
                    [_encode(encoding, text.as_py()) for text in texts],
                    pa.list_(pa.int32()),
                )

        return arrow_udf(encode, "array<int>")(_to_valid_utf8(text_col))

    def token_count(self, text_col: str) -> Column:
        """Return the token count for `text_col`. This is several times faster than computing `token_ids`."""

        def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = self.encoding()
            starts_word = np.zeros(encoding.n_vocab, bool)
            starts_word[
                [
                    encoding.encode_single_token(t)
                    for t in encoding.token_byte_values()
                    if t[:1] == b" "
                ]
            ] = True
            for texts in batches:
                chunks = split_batches(
                    [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
                )
                yield pa.array(
                    np.concatenate(
                        [
                            _count_tokens(encoding, starts_word, chunk["text"])
                            for chunk in chunks
                        ]
                    )
                )

        return arrow_udf(count, "bigint")(_to_valid_utf8(text_col))


def _to_valid_utf8(text_col: str) -> Column:
    return make_valid_utf8(coalesce(text_col, lit("")))


def _encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    parts = [
        encoding.encode_to_numpy(part, disallowed_special=())
        for part in _LONG_RUN_PATTERN.split(text)
    ]
    return np.concatenate(parts).astype(np.int32)


def _count_tokens(
    encoding: tiktoken.Encoding, starts_word: np.ndarray, texts: pa.StringArray
) -> np.ndarray:
    """Count the tokens in each text, encoding each distinct word only once.

    This is safe because no token crosses the boundary before a word's leading space. Texts with very
    long words, or with spaces that do not start a word, fall back to being encoded in full.
    """
    word_lists = pc.split_pattern(texts, " ")
    words = word_lists.values.dictionary_encode()
    offsets = word_lists.offsets.to_numpy()[:-1]
    prefixed_words = pc.binary_join_element_wise("", words.dictionary, " ")
    word_ids = words.indices.to_numpy()
    is_irregular = pc.match_substring_regex(
        prefixed_words, _SPACE_WITHOUT_WORD_PATTERN
    ).to_numpy(zero_copy_only=False)
    is_irregular |= pc.binary_length(prefixed_words).to_numpy() >= _MAX_RUN_LENGTH

    tokens = encoding.encode_to_numpy(
        "".join(prefixed_words.filter(~is_irregular).to_pylist()), disallowed_special=()
    )
    tokens_per_word = np.zeros(len(prefixed_words), np.int64)
    tokens_per_word[~is_irregular] = np.diff(
        np.flatnonzero(starts_word[tokens]), append=len(tokens)
    )
    counts_after_first_word = (
        np.add.reduceat(tokens_per_word[word_ids], offsets)
        - tokens_per_word[word_ids[offsets]]
    )

    needs_fallback = np.logical_or.reduceat(is_irregular[word_ids], offsets)
    texts_to_encode = pc.if_else(
        needs_fallback, texts, word_lists.values.take(offsets)
    ).to_pylist()
    return np.where(needs_fallback, 0, counts_after_first_word) + [
        len(_encode(encoding, text)) for text in texts_to_encode
    ]
