"""Shard assignment using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim their next
free slot in round-robin order. Slot counts therefore differ by at most one, and adding or removing a shard
leaves most other assignments unchanged. A row goes to the shard that owns the slot its key hashes to.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame

from tidyledger.functions.text import quoted
from tidyledger.operators.frames import row_hash, unique_column_name, with_columns

# Capped because the lookup table is broadcast, at 8 bytes per slot.
MAX_SLOTS = 5_000_011
# Including the text in the key spreads rows with null or duplicate ids across all shards.
DOCUMENT_KEY = ("doc_id", "text")


@dataclass(frozen=True)
class ShardTable:
    """Lookup table that maps each slot to a shard."""

    owners: tuple[int, ...]

    @classmethod
    def build(
        cls, shards: Iterable[int] | Mapping[int, float], num_slots: int = 65_537
    ) -> ShardTable:
        """Build a lookup table from shard ids or a mapping of shard id to weight. Input order does not matter.

        A shard with half the maximum weight claims a slot every other round. About 100 slots per shard
        keep each shard within 1% of its target share. Keep `num_slots` fixed when resharding.
        """
        weights = (
            dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
        )
        if not weights or min(weights.values()) <= 0:
            raise ValueError("A table needs at least one shard, and positive weights")
        if not len(weights) <= num_slots <= MAX_SLOTS or not _is_prime(num_slots):
            raise ValueError(
                f"The number of slots must be a prime between the number of shards and {MAX_SLOTS}"
            )
        max_weight = max(weights.values())
        shard_states = [
            (shard, weights[shard] / max_weight, _slot_permutation(shard, num_slots))
            for shard in sorted(weights)
        ]
        owners: dict[int, int] = {}
        for round_index in count():
            for shard, relative_weight, permutation in shard_states:
                if math.ceil((round_index + 1) * relative_weight) > math.ceil(
                    round_index * relative_weight
                ):
                    owners[next(slot for slot in permutation if slot not in owners)] = (
                        shard
                    )
                    if len(owners) == num_slots:
                        return cls(tuple(owners[slot] for slot in range(num_slots)))

    def place(self, df: DataFrame, key: Sequence[str] = DOCUMENT_KEY) -> DataFrame:
        """Add or replace the `slot` and `shard` columns, without a shuffle.

        Assignment depends only on the `key` columns, with null treated as a regular value. Duplicate rows
        therefore share a shard, and adding rows never moves existing ones. Empty input gives empty output.
        """
        num_slots = len(self.owners)
        lookup = pa.table(
            {
                "slot": pa.array(range(num_slots), pa.int32()),
                "shard": pa.array(self.owners, pa.int32()),
            }
        )
        slotted_df = with_columns(
            df, slot=f"int(pmod({row_hash([*map(quoted, key)])}, {num_slots}))"
        ).drop("shard")
        sharded_df = slotted_df.join(
            df.sparkSession.createDataFrame(lookup).hint("broadcast"), "slot", "left"
        )
        return sharded_df.select(*map(quoted, slotted_df.columns), "shard")

    def moves(
        self, sharded_df: DataFrame, key: Sequence[str] = DOCUMENT_KEY
    ) -> DataFrame:
        """Return the rows of `sharded_df` that this table reassigns, with `old_shard` and the new `shard`."""
        old_shard_col = unique_column_name("_old_shard", sharded_df)
        moved_df = self.place(
            with_columns(sharded_df, **{old_shard_col: "shard"}), key
        ).where(f"shard <> {old_shard_col}")
        return with_columns(moved_df, old_shard=old_shard_col).drop(old_shard_col)

    def write(
        self, df: DataFrame, path: str, key: Sequence[str] = DOCUMENT_KEY
    ) -> DataFrame:
        """Assign shards, write Parquet partitioned by shard to the new directory `path`, and read it back.

        Large shards are written by multiple tasks. Each file is sorted by slot, which interleaves the sources.
        """
        sharded_df = self.place(df, key)
        sharded_df.hint("rebalance", "shard").sortWithinPartitions(
            "shard", "slot"
        ).write.partitionBy("shard").parquet(path)
        return df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _slot_permutation(shard: int, num_slots: int) -> Iterator[int]:
    """Return a slot permutation seeded by the shard id. Any step visits every slot because `num_slots` is prime."""
    seed = int.from_bytes(hashlib.sha256(str(shard).encode()).digest())
    offset = seed % num_slots
    step = seed // num_slots % (num_slots - 1) + 1
    return ((offset + i * step) % num_slots for i in range(num_slots))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )
