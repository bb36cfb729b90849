"""Shingle sets and their HyperMinHash sketches (Yu and Weber, 2020).

A single hash function assigns shingles to buckets. Each bucket's minimum hash is stored in a 16-bit register
as its number of leading zeros and the ten bits after the first 1, like a small floating-point number.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

BUCKET_BITS = 7
NUM_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
EMPTY_REGISTER = 0

# The number of hash bits that a double can represent exactly.
_VALUE_BITS = 53
# Odd multipliers with good bit mixing, from SplitMix64.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def shingle_set(text: bytes | None, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all shingles of `shingle_size` words, after ASCII lowercasing.

    A shorter text produces a single shingle, and a text without words produces none.
    """
    words = (text or b"").lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return word_hashes
    num_shingles = max(len(words) - shingle_size + 1, 1)
    shingles = np.zeros(num_shingles, np.uint64)
    for offset in range(min(shingle_size, len(words))):
        shingles = _mix_bits(shingles + word_hashes[offset : offset + num_shingles])
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def build_sketch(shingles: np.ndarray) -> np.ndarray:
    """Build the sketch registers for a `shingle_set`. Its hashes are sorted, so each bucket's minimum comes first."""
    registers = np.full(NUM_BUCKETS, EMPTY_REGISTER, np.uint16)
    if len(shingles):
        buckets = shingles >> np.uint64(64 - BUCKET_BITS)
        is_bucket_start = np.append(True, buckets[1:] != buckets[:-1])
        min_hashes = shingles[is_bucket_start] << np.uint64(BUCKET_BITS) >> np.uint64(
            64 - _VALUE_BITS
        ) | np.uint64(1)
        fraction, bit_length = np.frexp(min_hashes.astype(np.float64))
        mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
        registers[buckets[is_bucket_start]] = (
            _VALUE_BITS - bit_length + 1
        ) << MANTISSA_BITS | mantissa
    return registers


def estimate_similarity(
    sketch: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity of `sketch` to each row of `candidates`, and the number of buckets used.

    Different shingles with equal leading-zero counts share a mantissa with probability 2^-10. The number
    of buckets that match on the zero count alone is therefore used to correct for hash collisions.
    """
    non_empty = sketch != EMPTY_REGISTER
    bucket_counts = np.count_nonzero(non_empty | (candidates != EMPTY_REGISTER), axis=1)
    difference = candidates[:, non_empty] ^ sketch[non_empty]
    matches = np.count_nonzero(difference == 0, axis=1)
    partial_matches = (
        np.count_nonzero(difference < 1 << MANTISSA_BITS, axis=1) - matches
    )
    return (
        matches - partial_matches / ((1 << MANTISSA_BITS) - 1)
    ) / bucket_counts, bucket_counts


def band_keys(sketches: np.ndarray, band_width: int) -> np.ndarray:
    """Return an LSH key per band of `band_width` registers in each sketch. The key's lowest byte is the band index.

    Each row of `sketches` must be non-empty. Short texts leave buckets empty, and empty bands would
    match all other short texts. Sketches are therefore densified: each empty bucket copies the first
    non-empty bucket in its own random probe order (Shrivastava, 2017).
    """
    source_buckets = np.tile(np.arange(NUM_BUCKETS), (len(sketches), 1))
    rows, buckets = np.nonzero(sketches == EMPTY_REGISTER)
    for probe in _DENSIFICATION_ORDER:
        if not len(rows):
            break
        source_buckets[rows, buckets] = probed_buckets = probe[buckets]
        still_empty = sketches[rows, probed_buckets] == EMPTY_REGISTER
        rows = rows[still_empty]
        buckets = buckets[still_empty]
    densified = (
        source_buckets << 16 | np.take_along_axis(sketches, source_buckets, axis=1)
    ).astype(np.uint64)
    num_bands = NUM_BUCKETS // band_width
    keys = np.zeros((len(sketches), num_bands), np.uint64)
    for offset in range(band_width):
        keys = _mix_bits(
            keys + densified[:, offset : num_bands * band_width : band_width]
        )
    return (keys << np.uint64(8) | np.arange(num_bands, dtype=np.uint64)).view(np.int64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _STEP
    values ^= values >> np.uint64(32)
    values *= _SCRAMBLE
    return values ^ values >> np.uint64(29)


_DENSIFICATION_ORDER = (
    _mix_bits(np.arange(NUM_BUCKETS * NUM_BUCKETS, dtype=np.uint64))
    .reshape(NUM_BUCKETS, NUM_BUCKETS)
    .argsort(axis=0)
)
