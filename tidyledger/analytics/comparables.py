"""Estimate each sale's price from the most similar recent sales on the same street."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidyledger.operators.frames import (
    aggregate_by_sorting,
    comma_join,
    union_all,
    with_columns,
)
from tidyledger.operators.lookup import Lookup, lookup
from tidyledger.operators.sequences import OrderedGroups, RunningAggregate
from tidyledger.operators.sizing import largest_input_bytes, estimate_task_count
from tidyledger.operators.skew import find_skewed_groups
from tidyledger.operators.survivorship import top_n_per_key
from tidyledger.storage import materialize

_STREET_KEYS = ("town", "street_name", "flat_type")
_POOL_KEYS = (*_STREET_KEYS, "sale_month")
_CELL_KEYS = (*_POOL_KEYS, "floor_area_sqm")
# Area differences are compared to six decimal places. Buckets are ten times as wide, so a candidate
# is strictly farther away than any candidate at least two buckets closer.
_AREA_BUCKET_EXPR = "rint(floor_area_sqm * 100000)"
_CANDIDATE_STRUCT = (
    "struct(floor_area_sqm AS area, -sale_month AS age, txn_id, price_per_sqm)"
)
_HAS_CANDIDATES = "size(offers) > 0"


def value_by_comparables(
    sales: DataFrame, k: int = 5, lookback_months: int = 12
) -> DataFrame:
    """Add `comparable_ids`, `estimated_price` and `price_ratio` to the output of `get_valid_sales`.

    Comparables are the top `k` sales with the same street and flat type in the prior `lookback_months`,
    ranked by area difference, then recency, then lowest `txn_id`. To avoid a pairwise join, sales with
    the same month and area are grouped into one cell, and each cell searches only nearby area buckets.
    """
    sales_with_street = sales.where("street_name IS NOT NULL").selectExpr(
        *_CELL_KEYS, "txn_id", "price_per_sqm"
    )
    candidates = materialize(
        top_n_per_key(sales_with_street, _CELL_KEYS, ["txn_id"], k), "cells"
    )
    joined = lookup(
        sales, _find_nearest_comparables(candidates, k, lookback_months), _CELL_KEYS
    )
    return with_columns(
        joined,
        comparable_ids="nvl(comparable_ids, array())",
        estimated_price="floor_area_sqm * comparable_rate",
        price_ratio="try_divide(resale_price, floor_area_sqm * comparable_rate)",
    ).drop("comparable_rate")


def _find_nearest_comparables(
    candidates: DataFrame, k: int, lookback_months: int
) -> DataFrame:
    """Return `comparable_ids` and their median unit price, `comparable_rate`, for each cell."""
    skewed_groups = find_skewed_groups(candidates, _STREET_KEYS)
    if skewed_groups is None:
        return _select_comparables(
            _area_buckets_by_street(candidates, lookback_months), k
        )
    skewed_streets = Lookup(skewed_groups.select(*_STREET_KEYS), _STREET_KEYS)
    non_skewed, skewed = (
        skewed_streets.join(candidates, how) for how in ("anti", "semi")
    )
    return _select_comparables(
        _area_buckets_by_street(non_skewed, lookback_months), k
    ).union(_select_comparables(_area_buckets_by_pool(skewed, lookback_months), k))


def _area_buckets_by_street(
    candidates: DataFrame, lookback_months: int
) -> OrderedGroups:
    """Build area buckets, repartitioning by street before exploding each sale into the later months with sales."""
    input_bytes = largest_input_bytes(candidates)
    partitioned = candidates.repartition(
        estimate_task_count(
            candidates.sparkSession, input_bytes and input_bytes * lookback_months
        ),
        *_STREET_KEYS,
    )
    forward_window = f"PARTITION BY {comma_join(_STREET_KEYS)} ORDER BY sale_month RANGE BETWEEN CURRENT ROW AND {lookback_months} FOLLOWING"
    with_pools = with_columns(
        partitioned, pools=f"collect_set(sale_month) OVER ({forward_window})"
    )
    entries = with_columns(with_pools, pool="explode(pools)").selectExpr(
        *_STREET_KEYS,
        "pool AS sale_month",
        f"{_AREA_BUCKET_EXPR} AS slot",
        "if(pool = sale_month AND position = 1, floor_area_sqm, NULL) AS asked",
        f"if(pool > sale_month, {_CANDIDATE_STRUCT}, NULL) AS offer",
    )
    return OrderedGroups(_aggregate_area_buckets(entries), _POOL_KEYS, ["slot"])


def _area_buckets_by_pool(candidates: DataFrame, lookback_months: int) -> OrderedGroups:
    """Build area buckets for skewed streets, partitioning by month and splitting skewed months into area ranges."""
    query_areas = candidates.where("position = 1").selectExpr(
        *_POOL_KEYS, f"{_AREA_BUCKET_EXPR} AS slot", "floor_area_sqm AS asked"
    )
    exploded_candidates = candidates.selectExpr(
        *_STREET_KEYS,
        f"{_AREA_BUCKET_EXPR} AS slot",
        f"{_CANDIDATE_STRUCT} AS offer",
        f"explode(sequence(sale_month + 1, sale_month + {lookback_months})) AS sale_month",
    )
    entries = union_all(
        [
            query_areas,
            lookup(
                exploded_candidates,
                candidates.selectExpr(*_POOL_KEYS).distinct(),
                _POOL_KEYS,
                "semi",
            ),
        ]
    )
    if find_skewed_groups(entries, _POOL_KEYS) is None:
        return OrderedGroups(
            _aggregate_area_buckets(entries.repartition(*_POOL_KEYS)),
            _POOL_KEYS,
            ["slot"],
        )
    return OrderedGroups.sliced(_aggregate_area_buckets(entries), _POOL_KEYS, ["slot"])


def _aggregate_area_buckets(entries: DataFrame) -> DataFrame:
    """Collect the query areas (`asked`) and candidate sales (`offers`) in each area bucket."""
    return aggregate_by_sorting(
        entries,
        [*_POOL_KEYS, "slot"],
        asked="collect_list(asked)",
        offers="collect_list(offer)",
    )


def _select_comparables(buckets: OrderedGroups, k: int) -> DataFrame:
    buckets = buckets.looking_back(
        earlier=RunningAggregate("sum", f"int({_HAS_CANDIDATES})")
    )
    with_neighbours = buckets.around(
        "nearby",
        f"if({_HAS_CANDIDATES}, offers, NULL)",
        f"nvl(earlier, 0) + int({_HAS_CANDIDATES})",
        k + 1,
    )
    cells = with_neighbours.selectExpr(
        *_POOL_KEYS, "nearby", "explode(asked) AS floor_area_sqm"
    )
    distances_expr = """transform(flatten(nearby), offer -> struct(
        rint(abs(offer.area - floor_area_sqm) * 1000000) AS gap, offer.age, offer.txn_id, offer.price_per_sqm))"""
    nearest = with_columns(
        cells, chosen=f"slice(sort_array({distances_expr}), 1, {k})"
    ).where("size(nearby) > 0")
    median_expr = "(get(rates, int((size(rates) - 1) div 2)) + get(rates, int(size(rates) div 2))) / 2"
    return with_columns(nearest, rates="sort_array(chosen.price_per_sqm)").selectExpr(
        *_CELL_KEYS,
        "chosen.txn_id AS comparable_ids",
        f"{median_expr} AS comparable_rate",
    )
