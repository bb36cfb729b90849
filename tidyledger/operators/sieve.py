"""Bloom filters that exclude non-matching rows before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidyledger.operators.frames import aggregate, comma_join, union_all
from tidyledger.operators.lookup import Lookup
from tidyledger.operators.sizing import BROADCAST_BYTES, is_small
from tidyledger.storage import materialize

_BYTES_PER_WORD = 32
_MIN_WORDS = 64


class BloomFilter:
    """A Bloom filter of keys, stored as a table of 64-bit words that is always small enough to broadcast.

    There are no false negatives. The false positive rate is about one in eight at fifteen keys per
    word, so candidate rows still need an exact comparison. Key types must match on both sides.
    """

    def __init__(self, hashes: DataFrame) -> None:
        self._words = max(
            BROADCAST_BYTES.of(hashes.sparkSession) // _BYTES_PER_WORD, _MIN_WORDS
        )
        words = aggregate(
            hashes,
            [f"pmod(_hash, {self._words}) AS _word"],
            _bits=f"bit_or({_bit_mask_expr('_hash')})",
        )
        self._table = materialize(words, "sieve").hint("broadcast")

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a Bloom filter of the keys in `df`."""
        return cls(df.selectExpr(f"{_hash_of(keys)} AS _hash"))

    @classmethod
    def of_repeats(cls, df: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a Bloom filter of the duplicate keys in `df`. Only key hashes are shuffled."""
        return cls(
            aggregate(df, [f"{_hash_of(keys)} AS _hash"], copies="count(*)").where(
                "copies > 1"
            )
        )

    def split(self, df: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches for the `on` expressions. Each result scans `df`."""
        hashed = df.selectExpr("*", f"{_hash_of(on)} AS _hash")
        probed = hashed.join(
            self._table, expr(f"pmod(_hash, {self._words}) = _word"), "left"
        )
        might_match = f"({_bit_mask_expr('_hash')} & ~nvl(_bits, 0L)) = 0"
        return probed.where(might_match).select(*df.columns), probed.where(
            f"NOT {might_match}"
        ).select(*df.columns)


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose keys are not in `lookup_df`. Small inputs are not worth filtering and are returned as is."""
    return df if is_small(df) else BloomFilter.of(lookup_df, keys).split(df, keys)[0]


def sparse_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like `lookup`, shuffling only likely matches. Use when few rows match and `df` is cheap to scan twice."""
    key_lookup = Lookup(lookup_df, keys, store=not is_small(df))
    if not key_lookup.is_large:
        return key_lookup.join(df, how)
    candidates, unmatched = BloomFilter.of(key_lookup.table, keys).split(df, keys)
    # Force a sort-merge join: Spark uses the on-disk size and would broadcast far too many keys if they compress well.
    joined = key_lookup.join(candidates.hint("merge"), how)
    return joined if how in ("inner", "semi") else union_all([joined, unmatched])


def sparse_distinct(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like `distinct`, shuffling only rows whose `keys` may repeat. Use when `df` is cheap to rescan."""
    if is_small(df):
        return df.distinct()
    possible_duplicates, unique_rows = BloomFilter.of_repeats(df, keys).split(df, keys)
    return unique_rows.union(possible_duplicates.distinct())


def _hash_of(keys: Sequence[str]) -> str:
    return f"xxhash64({comma_join(keys)})"


def _bit_mask_expr(hash_col: str) -> str:
    bits = (
        f"shiftleft(1L, int(shiftrightunsigned({hash_col}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    return f"({' | '.join(bits)})"
