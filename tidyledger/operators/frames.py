"""DataFrame helpers that take SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidyledger.functions.text import literal


def comma_join(expressions: Iterable[str]) -> str:
    """Join expressions with commas."""
    return ", ".join(expressions)


def row_hash(columns: Sequence[str], seed: int = 0) -> str:
    """Return SQL for a 64-bit hash of `columns`. Unlike plain `xxhash64`, it is sensitive to which columns are null."""
    return (
        f"xxhash64({seed}, {comma_join(f'{name}, {name} IS NULL' for name in columns)})"
    )


def fingerprint(value: str) -> str:
    """Return SQL for a 64-bit hash of `value`, preserving nulls."""
    return f"if({value} IS NULL, NULL, xxhash64({value}))"


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to `name` until it does not collide with any column in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the input columns."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def aggregate(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by `keys` and compute the named aggregates."""
    return rows.groupBy(*map(expr, keys)).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def prepend_key_hash(keys: Sequence[str]) -> list[str]:
    """Prefix `keys` with their hash. Grouping is unchanged, but sorting avoids most string comparisons."""
    return [f"xxhash64({comma_join(keys)})", *keys]


def aggregate_by_sorting(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Run `aggregate` with a leading key hash, for wide keys and struct aggregates that use sort-based aggregation."""
    key_hash, *_ = prepend_key_hash(keys)
    return aggregate(rows, [f"{key_hash} AS _key_hash", *keys], **aggregates).drop(
        "_key_hash"
    )


def melt(
    rows: DataFrame, values: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `values` into `(column_name, value)` rows, so many columns can be counted in one pass."""
    pairs = comma_join(
        f"{literal(name)}, {expression}" for name, expression in values.items()
    )
    return rows.selectExpr(
        *keep, f"stack({len(values)}, {pairs}) AS (column_name, value)"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result, *others = dfs
    for df in others:
        result = result.unionByName(df, allowMissingColumns=True)
    return result


def merge_on_keys(dfs: Sequence[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames into one row per key, treating null keys as equal.

    The inputs must have at most one row per key and disjoint non-key columns.
    """
    if len(dfs) == 1:
        return dfs[0]
    unioned = union_all(dfs)
    aggregates = {
        name: f"any_value({name}, true)" for name in unioned.columns if name not in keys
    }
    return aggregate(unioned, keys, **aggregates)


def checksum(rows: DataFrame) -> str:
    """Return an order-independent checksum that changes when a row is added, removed or modified."""
    hash_sum = f"coalesce(sum(CAST({row_hash(rows.columns)} AS DECIMAL(28, 0))), 0)"
    count, digest = aggregate(rows, [], rows="count(*)", digest=hash_sum).first()
    return f"{count}-{int(digest) % 2**64:016x}"
