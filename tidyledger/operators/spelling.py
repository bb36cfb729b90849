"""Fuzzy string matching within a small edit distance, without a cross join and without leaving the JVM.

Two strings are within k edits if and only if splitting each at k gaps can produce the same segments,
where a gap either removes one character or lies between two. The segments serve as join keys. All
strings that share a key are within that distance, so each key can be reduced to one row before a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidyledger.functions.bindings import let
from tidyledger.functions.text import literal
from tidyledger.operators.frames import aggregate, comma_join, union_all, with_columns
from tidyledger.operators.lookup import Lookup
from tidyledger.storage import materialize

_STRIDE = 256


def find_closest_spellings(
    unknown_df: DataFrame, known_df: DataFrame, blocking_keys: Sequence[str]
) -> DataFrame:
    """Match each `value` in `unknown_df` to the closest different `value` in `known_df` within two edits.

    Matches must share `blocking_keys`. Ties are broken by the larger `weight` in `known_df`, then by code point order.
    Returns `blocking_keys`, `value`, `suggestion`, `distance` and `weight` for the values that have a match.
    """
    columns = (*blocking_keys, "value", "array(0L) AS pieces", "value AS rest")
    spellings = union_all(
        [
            unknown_df.selectExpr(*columns, "false AS is_known"),
            known_df.selectExpr(*columns, "true AS is_known", "weight"),
        ]
    )
    one_gap = _with_gap_at_branch_points(
        materialize(spellings, "spellings"), blocking_keys
    )
    two_gaps = _with_gap_at_branch_points(one_gap, blocking_keys)
    keyed = with_columns(one_gap, distance="1").union(
        with_columns(two_gaps, distance="2")
    )

    join_keys = [*blocking_keys, "pieces", "rest"]
    candidates = aggregate(
        keyed.where("is_known"),
        join_keys,
        offer="min(struct(-weight AS lack, value AS suggestion))",
    )
    matches = Lookup(candidates, join_keys).join(keyed.where("NOT is_known"), "inner")
    best_matches = aggregate(
        matches,
        [*blocking_keys, "value"],
        best="min(struct(distance, offer.lack, offer.suggestion))",
    )
    return best_matches.selectExpr(
        *blocking_keys,
        "value",
        "best.suggestion",
        "best.distance",
        "-best.lack AS weight",
    )


def build_one_edit_edges(
    df: DataFrame,
    node_expr: str,
    text_expr: str,
    blocking_keys: Sequence[str],
    fixed: str = "",
) -> DataFrame:
    """Build edges (`left`, `right`) connecting strings that share `blocking_keys` and are one edit apart.

    Characters in `fixed` are never inserted, deleted or replaced. Strings that share a match key are
    linked only to its lowest node, which gives the same connected components with far fewer edges.
    """
    deletion_key = f"if(contains({literal(fixed)}, letter), NULL, array(before[place], after[place + 1]))"
    match_keys = let(
        f"""concat(
            transform(before, (piece, place) -> array(piece, after[place])),
            array_compact(transform(regexp_extract_all({text_expr}, '(?s).', 0), (letter, place) -> {deletion_key})))""",
        before=_prefix_digests(text_expr),
        after=f"reverse({_prefix_digests(f'reverse({text_expr})')})",
    )
    keyed = df.selectExpr(
        *blocking_keys,
        f"{node_expr} AS right",
        f"explode_outer({match_keys}) AS pieces",
    ).where("pieces IS NOT NULL")
    keyed = keyed.selectExpr(
        *blocking_keys,
        "right",
        "xxhash64(0, pieces) AS high",
        "xxhash64(1, pieces) AS low",
    )
    # Window partitions stay small: a key has at most one string per character that can fill its gap.
    min_node = (
        f"min(right) OVER (PARTITION BY {comma_join(['high', 'low', *blocking_keys])})"
    )
    return keyed.selectExpr(f"{min_node} AS left", "right").where("left <> right")


def _with_gap_at_branch_points(
    df: DataFrame, blocking_keys: Sequence[str]
) -> DataFrame:
    """Insert both kinds of gap, only where a `rest` value diverges from another with the same prefix.

    No matches are missed, since the first edit between two strings can always be made where they first
    differ. Branch points are found from prefix digests, so the row count is linear in string length.
    The digest of the prefix before the gap is appended to `pieces`.
    """
    group_keys = [*blocking_keys, "pieces"]
    prefix_structs = let(
        "transform(prefixes, (prefix, place) -> struct(place, prefix, nvl(get(prefixes, place + 1), prefix)))",
        prefixes=_prefix_digests("rest"),
    )
    suffixes = df.selectExpr(*group_keys, "rest").distinct()
    prefixes = suffixes.selectExpr(
        *group_keys,
        f"{_digest('rest')} AS digest",
        f"inline({prefix_structs}) AS (place, prefix, longer)",
    )
    prefixes = materialize(prefixes, "prefixes")
    branch_points = aggregate(
        prefixes, [*group_keys, "prefix"], is_fork="min(longer) <> max(longer)"
    ).where("is_fork")
    gap_positions = Lookup(branch_points, [*group_keys, "prefix"]).join(
        prefixes.drop("longer"), "semi"
    )
    joined = Lookup(gap_positions, [*group_keys, "digest"]).join(
        df, "inner", on=[*group_keys, _digest("rest")]
    )
    suffix_expr = (
        "explode(array(substr(rest, place + 1), substr(rest, place + 2))) AS rest"
    )
    variants = joined.selectExpr(
        "* EXCEPT (pieces, rest, place, prefix)",
        "concat(pieces, prefix) AS pieces",
        suffix_expr,
    )
    return materialize(variants, "gaps")


def _digest(*exprs: str) -> str:
    return f"array(xxhash64(0, {comma_join(exprs)}), xxhash64(1, {comma_join(exprs)}))"


def _prefix_digests(text_expr: str) -> str:
    """Return SQL for the 128-bit digests of all prefixes, including the empty one.

    Each digest is chained from the digest of the last complete stride.
    """
    partial_stride = (
        f"left(nvl(get(strides, int(cut div {_STRIDE})), ''), cut % {_STRIDE})"
    )
    chained_digests = (
        f"array_append(heads, {_digest('element_at(heads, -1)', 'stride')})"
    )
    return let(
        f"transform(sequence(0, length(whole)), cut -> {_digest(f'marks[cut div {_STRIDE}]', partial_stride)})",
        whole=text_expr,
        strides=f"regexp_extract_all(whole, '(?s).{{1,{_STRIDE}}}', 0)",
        marks=f"aggregate(strides, array(array(0L, 0L)), (heads, stride) -> {chained_digests})",
    )
