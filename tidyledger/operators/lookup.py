"""Join a large DataFrame to a lookup table without letting skewed keys overload a task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tidyledger.operators.frames import aggregate, comma_join, unique_column_name
from tidyledger.operators.sizing import BROADCAST_BYTES, GROUP_ROWS, is_small
from tidyledger.operators.skew import find_skewed_groups
from tidyledger.storage import materialize

# The rows of all skewed keys are divided into at most this many buckets, and a key is salted if it
# fills more than one. This bounds the broadcast table of salted keys, at 16 bytes per key.
_SKEWED_ROW_THRESHOLD = 1_000_000


class Lookup:
    """A lookup table with few rows per key, whose size is measured once to choose a join strategy.

    A table within `BROADCAST_BYTES` is broadcast, which avoids shuffling the large side. Larger
    tables use `salted_join`. Key comparison is null-safe.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        *,
        store: bool = False,
        never_null: Sequence[str] = (),
    ) -> None:
        """Materialize and measure `table`. Small inputs skip this extra job and let Spark choose the join strategy.

        Set `store` if the table can be much larger than its inputs, or if several actions will join with it.
        Keys that are `never_null` in the table use plain equality, which is faster than null-safe equality.
        """
        self.keys = tuple(keys)
        self._never_null = never_null
        self.table = table
        self.fits_broadcast = False
        self._measured = False
        if store or not is_small(table):
            self._measure()

    def join(
        self, rows: DataFrame, how: str = "left", on: Sequence[str] | None = None
    ) -> DataFrame:
        """Add the table's non-key columns to `rows`, or filter `rows` with a semi or anti join.

        `on` gives the join key expressions for `rows` when they differ from the table's key names.
        """
        if not self._measured and not is_small(rows):
            self._measure()
        if self.fits_broadcast:
            return _join(
                rows,
                self.table.hint("broadcast"),
                self.keys,
                how,
                on or self.keys,
                self._never_null,
            )
        return self._join_large(rows, how, on or self.keys)

    @property
    def is_large(self) -> bool:
        """Whether the table has been measured and is too large to broadcast."""
        return self._measured and not self.fits_broadcast

    def once(self, joined: DataFrame) -> DataFrame:
        """Materialize a `join` result if the table is large, so repeated reads do not recompute it."""
        return materialize(joined, "joined") if self.is_large else joined

    def _join_large(self, rows: DataFrame, how: str, on: Sequence[str]) -> DataFrame:
        return salted_join(rows, self.table, self.keys, how, on, self._never_null)

    def _measure(self) -> None:
        self.table, size_bytes = _materialize_with_size(self.table)
        self.fits_broadcast, self._measured = (
            size_bytes <= BROADCAST_BYTES.of(self.table.sparkSession),
            True,
        )


class LongTailLookup(Lookup):
    """A `Lookup` with a `weight` column that holds each key's frequency and is excluded from the join output.

    If the table is too large to broadcast, the hot keys are still broadcast and only the remaining rows are shuffled.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        weight: str,
        *,
        store: bool = False,
        never_null: Sequence[str] = (),
    ) -> None:
        self._weighted, self._weight = table, weight
        super().__init__(table.drop(weight), keys, store=store, never_null=never_null)

    def once(self, joined: DataFrame) -> DataFrame:
        """Return `joined` unchanged, since its shuffled part is already materialized."""
        return joined

    def _measure(self) -> None:
        self.table = self._weighted
        super()._measure()
        self._weighted, self.table = self.table, self.table.drop(self._weight)

    def _join_large(self, rows: DataFrame, how: str, on: Sequence[str]) -> DataFrame:
        if not self.is_large or rows.isStreaming or how not in ("left", "inner"):
            return super()._join_large(rows, how, on)
        hot_keys = self._heaviest().hint("broadcast")
        matched, unmatched = (
            _join(rows, hot_keys, self.keys, join_type, on, self._never_null)
            for join_type in ("inner", "anti")
        )
        return matched.union(
            materialize(super()._join_large(unmatched, how, on), "joined")
        )

    def _heaviest(self) -> DataFrame:
        """Return the rows for the most frequent keys, using the lowest power-of-two cutoff that fits in a broadcast."""
        bucket_expr = f"floor(log2({self._weight} + 1))"
        max_bytes = BROADCAST_BYTES.of(self.table.sparkSession)
        bucket_sizes = dict(
            aggregate(
                self._weighted,
                [bucket_expr],
                size=f"sum({_row_bytes_expr(self.table)})",
            ).collect()
        )
        valid_cutoffs = [
            cutoff
            for cutoff in bucket_sizes
            if sum(size for bucket, size in bucket_sizes.items() if bucket >= cutoff)
            <= max_bytes
        ]
        return self._weighted.where(
            f"{bucket_expr} >= {min(valid_cutoffs)}" if valid_cutoffs else "false"
        ).drop(self._weight)


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to `table` with a single-use `Lookup`."""
    return Lookup(table, keys).join(rows, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    on: Sequence[str] | None = None,
    never_null: Sequence[str] = (),
) -> DataFrame:
    """Join `rows` to a `table` of any size with few rows per key. See `Lookup` for the arguments.

    Skewed keys in `rows` are detected and salted to spread their rows across tasks. The matching
    rows of `table` are replicated for each salt value.
    """
    on = on or keys
    salt_counts = _salts_per_key(rows, on)
    if salt_counts is None:
        return _join(rows, table, keys, how, on, never_null)

    salt_col = unique_column_name("_salt", rows, table)

    def add_salt(df: DataFrame, join_keys: Sequence[str], salt_expr: str) -> DataFrame:
        joined = _join(
            df,
            salt_counts.toDF("key", salt_col),
            ["key"],
            "left",
            [_key_hash_expr(join_keys)],
            ["key"],
        )
        return joined.withColumn(salt_col, expr(salt_expr))

    rows = add_salt(rows, on, f"pmod(spark_partition_id(), coalesce({salt_col}, 1))")
    table = add_salt(table, keys, f"explode(sequence(0, coalesce({salt_col}, 1) - 1))")
    return _join(
        rows, table, [*keys, salt_col], how, [*on, salt_col], [*never_null, salt_col]
    ).drop(salt_col)


def _join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    on: Sequence[str],
    never_null: Sequence[str],
) -> DataFrame:
    key_aliases = {
        key: unique_column_name(f"_key_{index}", rows, table)
        for index, key in enumerate(keys)
    }
    table = table.toDF(*(key_aliases.get(name, name) for name in table.columns))
    key_pairs = zip(on, keys, strict=True)
    conditions = [
        f"({left}) {'=' if key in never_null else '<=>'} {key_aliases[key]}"
        for left, key in key_pairs
    ]
    return rows.join(table, expr(" AND ".join(conditions)), how).drop(
        *key_aliases.values()
    )


def _field_bytes_expr(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"16 + coalesce(octet_length({field.name}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8"
    return f"32 + 4 * coalesce(octet_length(string({field.name})), 0)"


def _row_bytes_expr(table: DataFrame) -> str:
    return " + ".join(["16L", *map(_field_bytes_expr, table.schema.fields)])


def _materialize_with_size(table: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `table` and estimate its uncompressed size in bytes in the same pass."""
    observation = Observation()
    materialized = materialize(
        table.observe(
            observation, expr(f"coalesce(sum({_row_bytes_expr(table)}), 0) AS bytes")
        ),
        "lookup",
    )
    return materialized, observation.get["bytes"]


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({comma_join(keys)})"


def _salts_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return each skewed key's hash and salt count. Streams are skipped because batch size bounds the rows per key."""
    if rows.isStreaming:
        return None
    skewed_keys = find_skewed_groups(
        rows.selectExpr(f"{_key_hash_expr(keys)} AS fingerprint"), ["fingerprint"]
    )
    if skewed_keys is None:
        return None
    total_rows = aggregate(skewed_keys, [], total="sum(estimated_rows)").first().total
    rows_per_salt = max(
        GROUP_ROWS.of(rows.sparkSession), total_rows / _SKEWED_ROW_THRESHOLD
    )
    salt_counts = skewed_keys.selectExpr(
        "fingerprint", f"int(ceil(estimated_rows / {rows_per_salt!r})) AS salts"
    )
    return salt_counts.where("salts > 1").hint("broadcast")
