"""Byte-level prediction by partial matching (PPM): escape method C with full exclusion (Moffat, 1990).

An n-gram is a context plus the next byte, packed into an integer after a leading sentinel 1 bit.
`ngram >> 8` gives its context, the empty context is 1, and sorting n-grams puts the tree in level order.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_ORDER = 6


def extract_longest_ngrams(texts: pa.BinaryArray, order: int) -> np.ndarray:
    """Return the n-gram with `order` bytes of context for every byte of `texts`. Texts are left-padded with spaces."""
    data = b"".join(b" " * order + text for text in texts.to_pylist())
    windows = np.ndarray(len(data), ">u8", data + bytes(8), strides=(1,))
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + order)
    valid_mask = np.ones(len(data), bool)
    valid_mask[ends[:, None] - np.arange(1, order + 1)] = False
    return (windows[valid_mask] >> np.uint64(56 - 8 * order)).astype(
        np.int64
    ) | 1 << 8 * (order + 1)


def truncate_to_suffix(ngrams: np.ndarray, num_bytes: int | np.ndarray) -> np.ndarray:
    """Truncate packed n-grams or contexts to their last `num_bytes` bytes."""
    return ngrams & (1 << 8 * num_bytes) - 1 | 1 << 8 * num_bytes


class ContextTree(NamedTuple):
    """A static PPM model with a code length for each known n-gram and an escape code length for each known context."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def of_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> ContextTree:
        """Build a tree from the `counts` of sorted `ngrams`, which must include the suffixes of every n-gram.

        A context's escape count is the number of distinct bytes seen after it. On escape, those bytes
        are excluded from the backoff context, which scales its remaining probabilities by a common
        factor. The model is static, so that factor is included in the escape's code length.
        """
        contexts, starts, distinct_counts = np.unique(
            ngrams >> 8, return_index=True, return_counts=True
        )
        totals = np.add.reduceat(counts, starts) + distinct_counts
        depth = (
            np.searchsorted(1 << 8 * np.arange(MAX_ORDER + 1), contexts, side="right")
            - 1
        )
        backoff_totals = totals[
            np.searchsorted(
                contexts, truncate_to_suffix(contexts, np.maximum(depth - 1, 0))
            )
        ]
        backoff_counts = counts[
            np.searchsorted(
                ngrams,
                truncate_to_suffix(
                    ngrams, np.repeat(np.maximum(depth, 1), distinct_counts)
                ),
            )
        ]
        exclusion_factors = (
            backoff_totals - np.add.reduceat(backoff_counts, starts)
        ) / backoff_totals
        # The empty context backs off to a uniform distribution over unseen bytes.
        exclusion_factors[0] = max(256 - distinct_counts[0], 1)
        return cls(
            ngrams,
            np.log2(np.repeat(totals, distinct_counts) / counts),
            contexts,
            np.log2(totals / distinct_counts * exclusion_factors),
        )

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of the last byte of each n-gram from `extract_longest_ngrams`."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(order + 1, 0, -1):
            suffixes = truncate_to_suffix(ngrams[pending], length)
            ngram_found, indices = _lookup_indices(self.grams, suffixes)
            bits[pending[ngram_found]] += self.gram_bits[indices]
            pending = pending[~ngram_found]
            context_found, indices = _lookup_indices(
                self.contexts, suffixes[~ngram_found] >> 8
            )
            bits[pending[context_found]] += self.escape_bits[indices]
        return bits


def compute_code_lengths(
    texts: pa.BinaryArray, trees: Iterable[ContextTree], order: int
) -> np.ndarray:
    """Return a matrix of code lengths with one row per text and one column per tree. Texts must be non-empty."""
    ngrams = pa.array(extract_longest_ngrams(texts, order)).dictionary_encode()
    unique_ngrams = ngrams.dictionary.to_numpy()
    inverse_indices = ngrams.indices.to_numpy()
    lengths = pc.binary_length(texts).to_numpy()
    starts = np.cumsum(lengths) - lengths
    return np.column_stack(
        [
            np.add.reduceat(
                tree.code_lengths(unique_ngrams, order).take(inverse_indices), starts
            )
            for tree in trees
        ]
    )


def _lookup_indices(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    found = sorted_keys[indices] == queries
    return found, indices[found]
