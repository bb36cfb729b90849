"""Running aggregates over ordered groups, including groups too large for a single window task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from tidyledger.operators.frames import (
    aggregate,
    prepend_key_hash,
    comma_join,
    with_columns,
)
from tidyledger.operators.lookup import lookup
from tidyledger.operators.skew import find_skewed_groups
from tidyledger.storage import materialize

_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


class RunningAggregate(NamedTuple):
    """An aggregate of `value` over the rows strictly before or after the current row; null if there are none."""

    function: Literal["sum", "min", "max"]
    value: str


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `key` and totally ordered by the columns in `order`.

    If any group is skewed, the table is range-partitioned into slices. Windows then run within
    each slice, and only one total per slice is propagated across the group.
    """

    sliced_rows: DataFrame
    key: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Create ordered groups from `df`, range-partitioning it if any group is skewed."""
        return (
            cls(df, keys, order)
            if find_skewed_groups(df, keys) is None
            else cls.sliced(df, keys, order)
        )

    @classmethod
    def sliced(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition `df` without sampling for skew. Use this for keys known to have low cardinality."""
        slices = with_columns(
            df.repartitionByRange(*keys, *order), _slice="spark_partition_id()"
        )
        return cls(materialize(slices, "slices"), keys, order)

    @property
    def rows(self) -> DataFrame:
        """The rows, including any columns added so far."""
        return self.sliced_rows.drop("_slice")

    def where(self, condition: str) -> OrderedGroups:
        """Filter the rows by `condition`."""
        return replace(self, sliced_rows=self.sliced_rows.where(condition))

    def previous(self, *columns: str) -> RunningAggregate:
        """Return a lag aggregate for `looking_back`: the previous row's sort columns and `columns` as a struct."""
        return RunningAggregate("max", f"struct({comma_join([*self.order, *columns])})")

    def next(self, *columns: str) -> RunningAggregate:
        """Return a lead aggregate for `looking_ahead`: the next row's sort columns and `columns` as a struct."""
        return RunningAggregate("min", f"struct({comma_join([*self.order, *columns])})")

    def looking_back(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add aggregates over all preceding rows of the group."""
        return self._accumulate("ASC", aggregates)

    def looking_ahead(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add aggregates over all following rows of the group."""
        return self._accumulate("DESC", aggregates)

    def around(
        self, output_col: str, value_expr: str, position_expr: str, radius: int
    ) -> DataFrame:
        """Collect the non-null values within `radius` of each row's position into the array `output_col`.

        `position_expr` must be an integer that is non-decreasing in sort order, with at most one value per position.
        Values just outside a slice's bounds are replicated into it, so no task needs a whole group.
        """
        df = with_columns(
            self.sliced_rows,
            **{output_col: value_expr},
            _place=position_expr,
            _borrowed="false",
        )
        keys = list(self.key)
        if "_slice" in df.columns:
            slice_bounds = aggregate(
                df, [*keys, "_slice"], _first="min(_place)", _last="max(_place)"
            )
            overlap_expr = f"array_union(sequence(_first - {radius}, _first), sequence(_last, _last + {radius}))"
            overlap_keys = slice_bounds.selectExpr(
                *keys, "_slice AS _borrower", f"explode({overlap_expr}) AS _place"
            )
            overlap_df = lookup(
                df.where(f"{output_col} IS NOT NULL"),
                overlap_keys,
                [*keys, "_place"],
                "inner",
            )
            overlap_df = with_columns(
                overlap_df.where("_borrower <> _slice"),
                _slice="_borrower",
                _borrowed="true",
            )
            df = df.unionByName(overlap_df.drop("_borrower"))
            keys = [*keys, "_slice"]
        window = f"PARTITION BY {comma_join(keys)} ORDER BY _place RANGE BETWEEN {radius} PRECEDING AND {radius} FOLLOWING"
        collected = with_columns(
            df, **{output_col: f"collect_list({output_col}) OVER ({window})"}
        )
        return collected.where("NOT _borrowed").drop("_slice", "_borrowed")

    def _accumulate(
        self, direction: str, aggregates: dict[str, RunningAggregate]
    ) -> OrderedGroups:
        def apply_window(
            df: DataFrame,
            keys: Sequence[str],
            order: Sequence[str],
            aggs: dict[str, RunningAggregate],
        ) -> DataFrame:
            window = f"""PARTITION BY {comma_join(prepend_key_hash(keys))}
                ORDER BY {comma_join(f"{name} {direction}" for name in order)}
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
            return with_columns(
                df,
                **{
                    name: f"{fn}({expr}) OVER ({window})"
                    for name, (fn, expr) in aggs.items()
                },
            )

        if "_slice" not in self.sliced_rows.columns:
            return replace(
                self,
                sliced_rows=apply_window(
                    self.sliced_rows, self.key, self.order, aggregates
                ),
            )

        slice_keys = [*self.key, "_slice"]
        carry_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}
        totals = aggregate(
            self.sliced_rows,
            slice_keys,
            **{name: f"{fn}({expr})" for name, (fn, expr) in carry_aggs.items()},
        )
        running_totals = apply_window(
            totals,
            self.key,
            ["_slice"],
            {name: RunningAggregate(fn, name) for name, (fn, _) in carry_aggs.items()},
        )
        combined = with_columns(
            lookup(
                apply_window(self.sliced_rows, slice_keys, self.order, aggregates),
                running_totals,
                slice_keys,
            ),
            **{
                name: _MERGE_TEMPLATES[fn].format(name, f"_carried_{name}")
                for name, (fn, _) in aggregates.items()
            },
        )
        return replace(
            self, sliced_rows=materialize(combined.drop(*carry_aggs), "slices")
        )
