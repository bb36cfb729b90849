"""Outlier detection using the interquartile range (IQR) rule."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidyledger.operators.frames import aggregate, union_all, with_columns
from tidyledger.operators.lookup import lookup
from tidyledger.operators.quantiles import Quantile, count_values, quantiles_from_counts
from tidyledger.operators.sizing import GROUP_VALUES
from tidyledger.operators.skew import find_skewed_groups
from tidyledger.storage import materialize

# Relative tolerance for bound comparisons, so floating-point error does not affect outlier flags.
TOLERANCE = 1e-9


def quartiles(value: str) -> dict[str, Quantile]:
    """Return the `q1` and `q3` column definitions for `summarize`."""
    return {"q1": Quantile(value, 0.25), "q3": Quantile(value, 0.75)}


def with_bounds(groups: DataFrame, multiplier: str | float) -> DataFrame:
    """Add `lower_bound` and `upper_bound` at `multiplier` times the IQR below `q1` and above `q3`."""
    margin = f"double({multiplier}) * (q3 - q1)"
    return with_columns(
        groups, lower_bound=f"q1 - {margin}", upper_bound=f"q3 + {margin}"
    )


def is_low(value: str, lower_bound: str = "lower_bound") -> str:
    """Return a SQL predicate for `value` being strictly below the bound (false if the bound is null)."""
    return f"coalesce({value} < {lower_bound} - {TOLERANCE}D * abs({lower_bound}) AND NOT isnan({lower_bound}), false)"


def is_high(value: str, upper_bound: str = "upper_bound") -> str:
    """Return a SQL predicate for `value` being strictly above the bound (false if the bound is null)."""
    return (
        f"coalesce({value} > {upper_bound} + {TOLERANCE}D * abs({upper_bound}), false)"
    )


def is_outlier(
    value: str, lower_bound: str = "lower_bound", upper_bound: str = "upper_bound"
) -> str:
    """Return a SQL predicate for `value` being strictly outside the bounds (false if the bounds are null)."""
    return f"({is_low(value, lower_bound)} OR {is_high(value, upper_bound)})"


def trim_outliers_iteratively(
    df: DataFrame, keys: Sequence[str], value: str, multiplier: float
) -> DataFrame:
    """Repeatedly apply the IQR rule to each group's remaining rows until no outliers are left.

    Adds `removed_in`: the 1-based pass that removed the row, or null if it was retained. A group's
    history is just a short list of bounds per pass, so the input is scanned twice: once to build
    the value counts used by all passes, and once to join with that history.
    """
    counts = count_values(df, keys, value).where("_rows > 0")
    skewed_groups = find_skewed_groups(counts, keys, limit=GROUP_VALUES)
    if skewed_groups is None:
        history = _compute_bounds_history_local(counts, keys, multiplier)
    else:
        skewed_groups = skewed_groups.selectExpr(*keys)
        history = _compute_bounds_history_local(
            lookup(counts, skewed_groups, keys, "anti"), keys, multiplier
        )
        history = history.union(
            _compute_bounds_history_distributed(counts, skewed_groups, multiplier)
        )
    outlier_flags = (
        f"transform(_bounds, bounds -> {is_outlier(value, 'bounds[0]', 'bounds[1]')})"
    )
    first_outlier_pass = f"int(nullif(array_position({outlier_flags}, true), 0))"
    return with_columns(lookup(df, history, keys), removed_in=first_outlier_pass).drop(
        "_bounds"
    )


def _bounds_per_pass(
    values: np.ndarray, counts: np.ndarray, multiplier: float
) -> list[list[float]]:
    """Return the bounds of each pass that removes outliers, given sorted distinct `values` and their `counts`."""
    history = []
    while values.size:
        cumulative_counts = np.cumsum(counts)
        positions = (cumulative_counts[-1] - 1) * np.array([0.25, 0.75])
        below, above = (
            values[
                np.searchsorted(cumulative_counts, round_fn(positions), side="right")
            ]
            for round_fn in (np.floor, np.ceil)
        )
        q1, q3 = np.where(
            below == above, below, below * (1 - positions % 1) + above * (positions % 1)
        )
        lower = q1 - multiplier * (q3 - q1)
        upper = q3 + multiplier * (q3 - q1)
        outlier_mask = (values < lower - TOLERANCE * abs(lower)) | (
            values > upper + TOLERANCE * abs(upper)
        )
        if not outlier_mask.any():
            break
        history.append([lower, upper])
        values, counts = values[~outlier_mask], counts[~outlier_mask]
    return history


def _compute_bounds_history_local(
    counts: DataFrame, keys: Sequence[str], multiplier: float
) -> DataFrame:
    """Compute the bounds history of low-cardinality groups, running all passes in memory one group at a time."""

    def compute_group_history(group: pa.Table) -> pa.Table:
        sorted_counts = group.select(["_value", "_rows"]).sort_by("_value")
        bounds = _bounds_per_pass(
            sorted_counts["_value"].to_numpy(),
            sorted_counts["_rows"].to_numpy(),
            multiplier,
        )
        column = pa.array([bounds], pa.list_(pa.list_(pa.float64())))
        return group.select(list(keys)).slice(0, 1).append_column("_bounds", column)

    schema = counts.selectExpr(
        *keys, "CAST(NULL AS array<array<double>>) AS _bounds"
    ).schema
    return counts.groupBy(*keys).applyInArrow(compute_group_history, schema)


def _compute_bounds_history_distributed(
    counts: DataFrame, groups: DataFrame, multiplier: float
) -> DataFrame:
    """Compute the bounds history of skewed groups, using distributed quartiles of the unconverged groups per pass."""
    keys = groups.columns
    active_groups = with_columns(groups, _floor="double(NULL)", _ceiling="double(NULL)")
    probabilities = {"_least": 0.0, "q1": 0.25, "q3": 0.75, "_most": 1.0}
    pass_bounds = []
    for pass_number in count(1):
        remaining = lookup(counts, active_groups, keys, "inner").where(
            f"NOT {is_outlier('_value', '_floor', '_ceiling')}"
        )
        summary = quantiles_from_counts(
            remaining, [*keys, "_floor", "_ceiling"], probabilities
        )
        groups_with_outliers = with_bounds(summary, multiplier).where(
            f"{is_low('_least')} OR {is_high('_most')}"
        )
        groups_with_outliers = materialize(groups_with_outliers, "trimming")
        pass_bounds.append(
            groups_with_outliers.selectExpr(
                *keys,
                f"{pass_number} AS _pass",
                "array(lower_bound, upper_bound) AS _pair",
            )
        )
        if groups_with_outliers.isEmpty():
            break
        active_groups = groups_with_outliers.selectExpr(
            *keys,
            "greatest(_floor, lower_bound) AS _floor",
            "least(_ceiling, upper_bound) AS _ceiling",
        )
    return aggregate(
        union_all(pass_bounds),
        keys,
        _bounds="sort_array(collect_list(struct(_pass, _pair)))._pair",
    )
