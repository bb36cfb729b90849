"""Exact column statistics and value distributions for data profiling."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tidyledger.functions.text import literal, quoted, strip_spaces
from tidyledger.operators.frames import aggregate, comma_join, melt, with_columns
from tidyledger.operators.lookup import lookup
from tidyledger.operators.survivorship import top_n_per_key


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    per: Sequence[str] = (),
    form: Callable[[str], str] | None = None,
) -> DataFrame:
    """Count values, including nulls, for several columns in one scan, as `column_name`, `value` and `row_count`.

    `form` normalizes values before comparison. It runs on the distinct values, not on every row.
    """
    keys = [*per, "column_name", "value"]
    values = melt(df, {name: f"string({quoted(name)})" for name in columns}, keep=per)
    counts = aggregate(values, keys, row_count="count(*)")
    if form is None:
        return counts
    return aggregate(
        with_columns(counts, value=form("value")), keys, row_count="sum(row_count)"
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count, null count and exact distinct count, even if `df` is empty."""
    return profile_from_counts(value_counts(df, df.columns), df.dtypes)


def profile_from_counts(
    counts: DataFrame, dtypes: Sequence[tuple[str, str]], per: Sequence[str] = ()
) -> DataFrame:
    """Build a `column_profile` from the precomputed `value_counts` of the columns in `dtypes`."""
    column_stats = aggregate(
        counts,
        [*per, "column_name"],
        total="sum(row_count)",
        missing="sum(if(value IS NULL, row_count, 0))",
        different="count(value)",
    )
    stats_map_expr = "map_from_entries(collect_list(struct(column_name, struct(total, missing, different))))"
    stack_args = comma_join(
        f"{literal(name)}, {literal(dtype)}, figures[{literal(name)}]"
        for name, dtype in dtypes
    )
    return (
        aggregate(column_stats, per, figures=stats_map_expr)
        .selectExpr(
            *per, f"stack({len(dtypes)}, {stack_args}) AS (`column`, dtype, found)"
        )
        .selectExpr(
            *per,
            "`column`",
            "dtype",
            "coalesce(found.total, 0) AS row_count",
            "coalesce(found.missing, 0) AS null_count",
            "bround(100 * found.missing / found.total, 4) AS null_pct",
            "coalesce(found.different, 0) AS distinct_count",
        )
    )


def value_distribution(
    counts: DataFrame, column: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return the `value_counts` of one column by descending frequency, with `value` renamed to that column."""
    column_counts = counts.where(f"column_name = {literal(column)}").orderBy(
        *per, counts.row_count.desc(), "value"
    )
    return column_counts.selectExpr(*per, f"value AS {quoted(column)}", "row_count")


def with_frequency_rank(counts: DataFrame) -> DataFrame:
    """Rank the values of `value_counts` within their column, most frequent first; ties share a rank.

    The window runs over distinct counts only, and n rows produce at most about sqrt(2n) of them.
    """
    keys = ["column_name", "row_count"]
    preceding_count = (
        "sum(tied) OVER (PARTITION BY column_name ORDER BY row_count DESC) - tied"
    )
    ranks = aggregate(counts, keys, tied="count(*)").selectExpr(
        *keys, f"{preceding_count} + 1 AS frequency_rank"
    )
    return lookup(counts, ranks, keys)


def rarest_values(df: DataFrame, columns: Sequence[str], count: int = 10) -> DataFrame:
    """Return the least frequent values of each column, ignoring leading and trailing whitespace."""
    counts = value_counts(df, columns, form=strip_spaces)
    rarest = top_n_per_key(counts, ["column_name"], ["row_count", "value"], count)
    return rarest.selectExpr("column_name", "position", "value", "row_count")


def compute_drift(counts: DataFrame, period_col: str) -> DataFrame:
    """Compare each period's `value_counts` with the previous period's. `period_col` must hold integers.

    `drift` is the total variation distance between the two distributions, from 0 to 1.
    """
    keys = ["column_name", period_col]
    totals = aggregate(counts, keys, period_rows="sum(row_count)")
    proportion_expr = "row_count / period_rows"
    stacked = lookup(counts, totals, keys).selectExpr(
        "column_name",
        "value",
        f"stack(2, {period_col}, {proportion_expr}, 0D, {period_col} + 1, 0D, {proportion_expr}) AS (at, present, past)",
    )
    proportions = aggregate(
        stacked,
        ["column_name", "value", "at"],
        present="sum(present)",
        past="sum(past)",
    )
    drift_stats = aggregate(
        proportions,
        ["column_name", f"at AS {period_col}"],
        drift="sum(abs(present - past)) / 2",
        new_values="count_if(past = 0)",
        lost_values="count_if(present = 0)",
        comparable="max(present) > 0 AND max(past) > 0",
    )
    return drift_stats.where("comparable").drop("comparable")
