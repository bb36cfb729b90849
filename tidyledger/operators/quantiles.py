"""Exact, linearly interpolated quantiles for groups of any size.

Spark's built-in `percentile` holds each group in a task's memory. This module counts equal values first,
then locates the target ranks with a running sum over a sort that can spill to disk. Skewed groups avoid
the single-task sort: histograms iteratively refine the range containing each rank until a single value
remains. A group of ten billion values takes about three such passes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tidyledger.operators.frames import (
    aggregate,
    comma_join,
    merge_on_keys,
    union_all,
    with_columns,
)
from tidyledger.operators.lookup import Lookup, lookup
from tidyledger.operators.sizing import GROUP_VALUES, is_small
from tidyledger.operators.skew import find_skewed_groups
from tidyledger.storage import materialize

_BUCKETS_PER_LOG_UNIT = 256
_BUCKETS_PER_RANGE = 1024


class Quantile(NamedTuple):
    """The quantile at zero-based position `(n - 1) * fraction` in the sorted non-null values of `value`."""

    value: str
    fraction: float


def median(value_expr: str) -> Quantile:
    """Return the `Quantile` for the median: the middle value, or the mean of the middle two."""
    return Quantile(value_expr, 0.5)


def summarize(
    rows: DataFrame, keys: Sequence[str], /, **columns: Quantile | str
) -> DataFrame:
    """Group by `keys` and compute each named `Quantile` or SQL aggregate."""
    sql_aggs = {
        name: column for name, column in columns.items() if isinstance(column, str)
    }
    results = [aggregate(rows, keys, **sql_aggs)] if sql_aggs else []
    for value_expr, fractions in _fractions_by_value(columns).items():
        results.append(
            quantiles_from_counts(
                count_values(rows, keys, value_expr), keys, fractions
            ).drop("value_count")
        )
    return merge_on_keys(results, keys).selectExpr(*keys, *columns)


def trailing_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    period_col: str,
    window_size: int,
    value_expr: str,
    /,
    **fractions: float,
) -> DataFrame:
    """Compute `value_count` and the named quantiles over the preceding `window_size` periods.

    Results are grouped by `keys` and `period_col`, which must be an integer column.
    """
    group_keys = [*keys, period_col]
    exploded = with_columns(
        count_values(rows, group_keys, value_expr),
        _later=f"explode(sequence(1, {window_size}))",
    )
    return quantiles_from_counts(
        with_columns(exploded, **{period_col: f"{period_col} + _later"}),
        group_keys,
        fractions,
    )


def count_values(rows: DataFrame, keys: Sequence[str], value_expr: str) -> DataFrame:
    """Count each `_value` per group as `_rows` (0 for null). The result is materialized for large inputs."""
    counts = aggregate(
        rows, [*keys, f"double({value_expr}) AS _value"], _rows=f"count({value_expr})"
    )
    return counts if is_small(rows) else materialize(counts, "value-counts")


def quantiles_from_counts(
    counts: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Compute `value_count` and the named quantiles per group from `count_values` output. Values may repeat."""
    skewed_groups = find_skewed_groups(
        counts.where("_rows > 0"), keys, limit=GROUP_VALUES
    )
    if skewed_groups is None:
        return _quantiles_by_sorting(counts, keys, fractions)
    skewed_keys = Lookup(skewed_groups.selectExpr(*keys), keys)
    skewed_quantiles = _quantiles_by_narrowing(
        skewed_keys.join(counts.where("_rows > 0"), "semi"), keys, fractions
    )
    return _quantiles_by_sorting(
        skewed_keys.join(counts, "anti"), keys, fractions
    ).union(skewed_quantiles)


def _fractions_by_value(
    columns: Mapping[str, Quantile | str],
) -> dict[str, dict[str, float]]:
    grouped: dict[str, dict[str, float]] = {}
    for name, column in columns.items():
        if isinstance(column, Quantile):
            grouped.setdefault(column.value, {})[name] = column.fraction
    return grouped


def _quantile_position(fraction: float) -> str:
    return f"((_total - 1) * {fraction!r}D)"


def _contains_rank(rank: str) -> str:
    """Return a SQL predicate that tests whether a range contains `rank`.

    A range holds `_rows` values from `_low` to `_high`, preceded by `_skipped` smaller values
    out of the group's `_total`.
    """
    return f"({rank} >= _skipped AND {rank} < _skipped + _rows)"


def _quantiles_from_ranges(
    ranges: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Interpolate quantiles from single-value ranges, which must cover the target ranks."""

    def interpolate(position: str) -> str:
        lower, upper = (
            f"max(if({_contains_rank(f'{round_fn}({position})')}, _low, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"if({lower} = {upper}, {lower}, {lower} * (1 - max({position}) % 1) + {upper} * (max({position}) % 1))"

    quantiles = {
        name: interpolate(_quantile_position(fraction))
        for name, fraction in fractions.items()
    }
    return aggregate(ranges, keys, value_count="max(_total)", **quantiles)


def _quantiles_by_sorting(
    counts: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    sum_up_to = f"sum(_rows) OVER (PARTITION BY {comma_join(keys)} ORDER BY _value ROWS BETWEEN UNBOUNDED PRECEDING AND"
    ranges = with_columns(
        counts,
        _low="_value",
        _skipped=f"{sum_up_to} CURRENT ROW) - _rows",
        _total=f"{sum_up_to} UNBOUNDED FOLLOWING)",
    )
    return _quantiles_from_ranges(ranges, keys, fractions)


def _quantiles_by_narrowing(
    counts: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    ranks = (
        f"{round_fn}({_quantile_position(fraction)})"
        for fraction in fractions.values()
        for round_fn in ("floor", "ceil")
    )
    rank_filter = " OR ".join(map(_contains_rank, ranks))
    values = counts.selectExpr(*keys, "_value", "_rows AS _copies")
    resolved_ranges = []
    ranges = _build_coarse_ranges(values, keys)
    while True:
        ranges = materialize(
            with_columns(
                ranges.where(rank_filter), _range="monotonically_increasing_id()"
            ),
            "ranges",
        )
        resolved_ranges.append(ranges.where("_low = _high"))
        unresolved_ranges = ranges.where("_low < _high")
        if unresolved_ranges.isEmpty():
            return _quantiles_from_ranges(union_all(resolved_ranges), keys, fractions)
        ranges = _refine_ranges(values, keys, unresolved_ranges)


def _histogram(values: DataFrame, keys: Sequence[str], bucket_expr: str) -> DataFrame:
    buckets = aggregate(
        values,
        [*keys, f"{bucket_expr} AS _bucket"],
        _rows="sum(_copies)",
        _low="min(_value)",
        _high="max(_value)",
    )
    running_total = f"sum(_rows) OVER (PARTITION BY {comma_join(keys)} ORDER BY _low)"
    return with_columns(buckets, _skipped=f"{running_total} - _rows").drop("_bucket")


def _build_coarse_ranges(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the initial ranges from logarithmic buckets, which work without knowing the scale of the values."""
    ranges = _histogram(
        values,
        keys,
        f"rint(sign(_value) * log1p(abs(_value)) * {_BUCKETS_PER_LOG_UNIT})",
    )
    return with_columns(
        ranges, _total=f"sum(_rows) OVER (PARTITION BY {comma_join(keys)})"
    )


def _refine_ranges(
    values: DataFrame, keys: Sequence[str], ranges: DataFrame
) -> DataFrame:
    """Split each range into equal-width buckets, or single values once it is small. Endpoints get their own buckets."""
    values_in_range = lookup(values, ranges, keys, "inner").where(
        "_value BETWEEN _low AND _high"
    )
    bucket_expr = f"""CASE
        WHEN _rows <= {GROUP_VALUES.of(values.sparkSession)} THEN _value
        WHEN _value = _low THEN -1
        WHEN _value = _high THEN {_BUCKETS_PER_RANGE + 1}
        ELSE rint(try_divide(_value - _low, _high - _low) * {_BUCKETS_PER_RANGE})
    END"""
    parent_ranges = Lookup(
        ranges.selectExpr("_range", *keys, "_total", "_skipped AS _skipped_before"),
        ["_range"],
    )
    subranges = parent_ranges.join(
        _histogram(values_in_range, ["_range"], bucket_expr), "inner"
    )
    return with_columns(subranges, _skipped="_skipped_before + _skipped").drop(
        "_range", "_skipped_before"
    )
