"""Approximate profiling in fixed memory, for inputs where exact profiling is too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidyledger.functions.text import literal, quoted
from tidyledger.operators.frames import aggregate, comma_join, melt, with_columns

# 2^14 registers give a standard error below 1%.
_HLL_PRECISION = 14
# Pre-merge the per-partition sketches in 256 groups, so no single task receives them all.
_MERGE_GROUP = "pmod(spark_partition_id(), 256)"


def _distinct_sketch(value_expr: str) -> str:
    return f"hll_sketch_agg(if({value_expr} IS NULL, NULL, xxhash64({value_expr})), {_HLL_PRECISION})"


def approx_profile(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for every column in one scan."""
    partial_aggs = {"total": "count(*)"}
    final_aggs = {"total": "coalesce(sum(total), 0)"}
    stack_rows = []
    for index, name in enumerate(df.columns):
        nulls_col = f"nulls_{index}"
        sketch_col = f"sketch_{index}"
        partial_aggs |= {
            nulls_col: f"count_if({quoted(name)} IS NULL)",
            sketch_col: _distinct_sketch(quoted(name)),
        }
        final_aggs |= {
            nulls_col: f"coalesce(sum({nulls_col}), 0)",
            sketch_col: f"hll_sketch_estimate(hll_union_agg({sketch_col}))",
        }
        stack_rows.append(f"{literal(name)}, total, {nulls_col}, {sketch_col}")
    partial_df = aggregate(
        with_columns(df, _group=_MERGE_GROUP), ["_group"], **partial_aggs
    )
    return aggregate(partial_df, [], **final_aggs).selectExpr(
        f"stack({len(stack_rows)}, {comma_join(stack_rows)}) AS (`column`, row_count, null_count, distinct_estimate)"
    )


def approx_running_distinct(
    df: DataFrame, period_col: str, value_expr: str
) -> DataFrame:
    """Compute per-period and cumulative row counts and approximate distinct counts.

    The unpartitioned window only processes one sketch per period.
    """
    running_window = f"OVER (ORDER BY {period_col} ROWS UNBOUNDED PRECEDING)"
    return aggregate(
        df, [period_col], row_count="count(*)", sketch=_distinct_sketch(value_expr)
    ).selectExpr(
        period_col,
        "row_count",
        f"sum(row_count) {running_window} AS running_rows",
        "hll_sketch_estimate(sketch) AS period_estimate",
        f"hll_sketch_estimate(hll_union_agg(sketch) {running_window}) AS running_estimate",
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], share: float = 0.002
) -> DataFrame:
    """Return the frequent values of each column with their estimated counts.

    Includes every value with a frequency of at least `share`, and none below half of that.
    A frequent-items sketch with m counters has an error of at most 3.5 / m of the rows. It is sized
    for an error of `share / 4`, and the cutoff lies midway between the two guaranteed bounds.
    """
    num_counters = math.ceil(14 / share)
    values = melt(df, {name: f"string({quoted(name)})" for name in columns})
    partial_df = aggregate(
        with_columns(values, _group=_MERGE_GROUP),
        ["column_name", "_group"],
        total="count(*)",
        sketch=f"approx_top_k_accumulate(value, {num_counters})",
    )
    merged_df = aggregate(
        partial_df,
        ["column_name"],
        total="sum(total)",
        sketch=f"approx_top_k_combine(sketch, {num_counters})",
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / share)})) AS (value, count_estimate)"
    is_frequent = f"value IS NOT NULL AND count_estimate >= total * {0.75 * share!r}D"
    return (
        merged_df.selectExpr("column_name", "total", top_k_expr)
        .where(is_frequent)
        .drop("total")
    )
