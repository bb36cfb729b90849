"""Mix sources to target weights using systematic sampling (Madow, 1949).

Within a source, a cumulative sum of expected copy counts assigns each document an interval. The
intervals are shifted by one random offset, and a document is sampled once per integer in its interval.
Each expected count is therefore rounded up or down, and the rounding errors cancel out. Sorting by
size keeps the difference between a source's total and its target within the size of its longest document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidyledger.llm.expressions import word_count
from tidyledger.llm.tables import (
    select_by_key,
    replicate_rows,
    row_key,
    stored,
    materialize_with_cleanup,
    with_position,
    with_exclusive_prefix_sum,
)
from tidyledger.operators.frames import (
    aggregate,
    comma_join,
    row_hash,
    unique_column_name,
    with_columns,
)
from tidyledger.operators.lookup import Lookup

_KEY = row_key("doc_id", "source", "text")
# Decimal sums are exact, so the result does not depend on partitioning.
_COPIES_TYPE = "decimal(24, 15)"


@dataclass(frozen=True)
class MixConfig:
    """Target `scale` times the corpus size, measured by the SQL `size`, with at most `max_repeats` copies per row."""

    scale: float = 1.0
    max_repeats: int = 3
    size: str = word_count("text")
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigning `cycle` round-robin to sources in code point order, nulls last."""
    sources = with_position(
        docs.selectExpr("source", "source IS NULL AS unnamed").distinct(),
        ["unnamed", "source"],
    )
    return sources.selectExpr(
        "source",
        f"double(array({comma_join(map(str, cycle))})[position % {len(cycle)}]) AS weight",
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target` and `copies` for every row of `docs`.

    Targets are proportional to `weight` in the `weights` table, summed over duplicate sources. Each
    target is capped at `max_repeats` times its source's size, and the excess is redistributed. Sources
    without a positive weight are excluded from the mix. Null is treated as a regular source. Documents
    of size 0, such as null texts, get no copies. Duplicate rows count as separate documents, ties in
    size are broken by a hash, other columns are ignored, and empty input produces an empty plan. The
    plan is deterministic for the same rows and seed, regardless of partitioning.
    """
    return materialize_with_cleanup(
        docs.sparkSession,
        "mix-plan",
        lambda: _build_mix_plan(docs, weights, mix).drop("key"),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Resample `docs` according to `plan_mix`. Rows with the same id, source and text are interchangeable."""
    copies_col = unique_column_name("_copies", docs)

    def compute_copy_counts() -> DataFrame:
        return aggregate(
            _build_mix_plan(docs, weights, mix).where("copies > 0"),
            ["key"],
            **{copies_col: "sum(copies)"},
        )

    copy_counts = materialize_with_cleanup(
        docs.sparkSession, "mix-copies", compute_copy_counts
    )
    return replicate_rows(
        select_by_key(docs, _KEY, copy_counts), copies_col, _KEY, copy_counts
    ).drop(copies_col)


def _build_mix_plan(docs: DataFrame, weights: DataFrame, mix: MixConfig) -> DataFrame:
    sizes = docs.selectExpr(
        f"{_KEY} AS key", "doc_id", "source", f"bigint(greatest({mix.size}, 0)) AS size"
    )
    sizes = stored(sizes, "sizes")
    sources = with_columns(
        _compute_target_sizes(
            aggregate(sizes, ["source"], source_size="sum(size)"), weights, mix
        ),
        rate=f"CAST(least(try_divide(target, source_size), {mix.max_repeats}) AS {_COPIES_TYPE})",
        offset=f"CAST(pmod({row_hash(['source'], mix.seed)}, 1000000000) / 1000000000 AS {_COPIES_TYPE})",
    )
    intervals = with_columns(
        Lookup(sources, ["source"], store=True).join(sizes),
        expected="if(size > 0, rate, 0)",
        draw=f"xxhash64({mix.seed}, key)",
    )
    intervals = with_exclusive_prefix_sum(
        intervals, "source", ["size", "draw"], start="expected"
    )
    copies_expr = (
        "bigint(floor(offset + start + expected) - floor(offset + start)) AS copies"
    )
    return intervals.selectExpr(
        "key", "doc_id", "source", "size", "source_size", "target", copies_expr
    )


def _compute_target_sizes(
    sources: DataFrame, weights: DataFrame, mix: MixConfig
) -> DataFrame:
    """Compute target sizes by water-filling: raise the size per unit weight until uncapped sources absorb the excess."""
    weights = weights.where("weight > 0 AND NOT isnan(weight)")
    weights = aggregate(weights, ["source AS weighted"], weight="double(sum(weight))")
    sources = sources.join(weights, sources.source.eqNullSafe(weights.weighted), "left")
    sources = stored(
        sources.selectExpr("source", "source_size", "coalesce(weight, 0D) AS weight"),
        "sources",
    )
    cap_expr = f"{mix.max_repeats} * source_size"
    size_per_weight = 0.0
    while True:
        is_capped = f"{size_per_weight!r}D * weight >= {cap_expr}"
        remaining_size = (
            f"{mix.scale!r}D * sum(source_size) - sum(if({is_capped}, {cap_expr}, 0))"
        )
        next_size_per_weight = (
            aggregate(
                sources,
                [],
                level=f"try_divide({remaining_size}, sum(if({is_capped}, 0, weight)))",
            )
            .first()
            .level
        )
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return sources.selectExpr(
                "source",
                "source_size",
                f"least({size_per_weight!r}D * weight, {cap_expr}) AS target",
            )
        size_per_weight = next_size_per_weight
