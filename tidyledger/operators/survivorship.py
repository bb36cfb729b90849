"""Survivorship rules for selecting the best row per key.

`order_by` is a list of SQL expressions. The best row is the one that sorts first, with nulls
first. The list must end in tie-breaker columns that make the ordering total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidyledger.operators.frames import (
    aggregate_by_sorting,
    prepend_key_hash,
    comma_join,
    with_columns,
)
from tidyledger.operators.lookup import lookup
from tidyledger.operators.skew import find_skewed_groups


def desc_nulls_last_keys(numeric_expr: str) -> list[str]:
    """Return sort keys that order `numeric_expr` descending, with null and NaN tied for last."""
    nan_as_null = f"nanvl({numeric_expr}, NULL)"
    return [f"{nan_as_null} IS NULL", f"-{nan_as_null}"]


def preference_sort_key(order_by: Sequence[str]) -> str:
    """Return SQL that combines `order_by` into one comparable struct; lower is better."""
    return f"struct({comma_join(f'{expr} AS term_{index}' for index, expr in enumerate(order_by))})"


def mark_best(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_id: Sequence[str],
    competes: str = "true",
) -> DataFrame:
    """Add `is_best` to every row in one shuffle, breaking ties by the lowest `row_id`.

    Only rows that could rank first need to share a partition. For a skewed key, the best row in
    the skew sample sets a threshold. Rows that sort after it cannot rank first, so they are salted
    across all partitions, as are rows for which `competes` is false.
    """
    order_by = [*order_by, *row_id]
    thresholds = find_skewed_groups(
        df.where(competes), keys, row_id, _bar=f"min({preference_sort_key(order_by)})"
    )
    if thresholds is not None:
        df = lookup(df, thresholds.drop("estimated_rows"), keys)
        competes = (
            f"({competes}) AND coalesce({preference_sort_key(order_by)} <= _bar, true)"
        )
    salted = with_columns(
        df, _salt=f"if({competes}, NULL, xxhash64({comma_join(row_id)}))"
    ).drop("_bar")
    window = f"PARTITION BY {comma_join(prepend_key_hash([*keys, '_salt']))} ORDER BY {comma_join(order_by)}"
    return with_columns(
        salted, is_best=f"row_number() OVER ({window}) = 1 AND _salt IS NULL"
    ).drop("_salt")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the top `n` rows per key, with a 1-based `position` column.

    Spark limits each key to `n` rows per task before the shuffle, so hot keys do not cause skew.
    """
    position_expr = f"row_number() OVER (PARTITION BY {comma_join(keys)} ORDER BY {comma_join(order_by)})"
    return with_columns(df, position=position_expr).where(f"position <= {n}")


def best_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the top-ranked row for each key."""
    return top_n_per_key(df, keys, order_by, 1).drop("position")


def with_survivor(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], row_id: str
) -> DataFrame:
    """Add the `row_id` of each key's best row as `survivor`, and the key's row count as `key_rows`."""
    survivor_expr = (
        f"min({preference_sort_key([*order_by, row_id])}).term_{len(order_by)}"
    )
    duplicate_keys = aggregate_by_sorting(
        df, keys, survivor=survivor_expr, key_rows="count(*)"
    ).where("key_rows > 1")
    return with_columns(
        lookup(df, duplicate_keys, keys),
        survivor=f"coalesce(survivor, {row_id})",
        key_rows="coalesce(key_rows, 1)",
    )
