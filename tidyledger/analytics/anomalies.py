"""Variants of IQR-based price outlier detection. Each takes the output of `get_valid_sales`."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidyledger.analytics.sales import MARKET_KEYS
from tidyledger.operators.frames import aggregate, with_columns
from tidyledger.operators.lookup import lookup
from tidyledger.operators.outliers import (
    is_high,
    is_low,
    is_outlier,
    quartiles,
    with_bounds,
)
from tidyledger.operators.quantiles import summarize, trailing_quantiles
from tidyledger.schema import YEARLY_PEER_KEYS

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def compute_peer_quartiles(sales: DataFrame, multiplier: float = 1.5) -> DataFrame:
    """Compute exact unit price quartiles, IQR bounds and outlier counts by year, town and flat type."""
    bounds = with_bounds(
        summarize(sales, YEARLY_PEER_KEYS, **quartiles("price_per_sqm")), multiplier
    )
    return aggregate(
        lookup(sales, bounds, YEARLY_PEER_KEYS),
        YEARLY_PEER_KEYS,
        sale_count="count(*)",
        **{name: f"max({name})" for name in ("q1", "q3", "lower_bound", "upper_bound")},
        low_count=f"count_if({is_low('price_per_sqm')})",
        high_count=f"count_if({is_high('price_per_sqm')})",
    )


def flag_by_approx_quartiles(sales: DataFrame, multiplier: float = 1.5) -> DataFrame:
    """Flag price outliers using approximate quartiles, computed in one pass with fixed memory per peer group."""
    quartiles_expr = (
        f"percentile_approx(price_per_sqm, array(0.25, 0.75), {SKETCH_ACCURACY})"
    )
    peer_quartiles = aggregate(
        sales, YEARLY_PEER_KEYS, q1=f"{quartiles_expr}[0]", q3=f"{quartiles_expr}[1]"
    )
    return _with_anomaly_flag(
        lookup(sales, peer_quartiles, YEARLY_PEER_KEYS), multiplier
    )


def flag_against_trailing_months(
    sales: DataFrame, lookback_months: int = 12, multiplier: float = 1.5
) -> DataFrame:
    """Flag outliers by town and flat type against the prior `lookback_months`, so later sales never change a flag."""
    peer_quartiles = trailing_quantiles(
        sales,
        MARKET_KEYS,
        "sale_month",
        lookback_months,
        "price_per_sqm",
        q1=0.25,
        q3=0.75,
    )
    joined = with_columns(
        lookup(sales, peer_quartiles, [*MARKET_KEYS, "sale_month"]),
        peer_count="nvl(value_count, 0)",
    )
    return _with_anomaly_flag(joined.drop("value_count"), multiplier)


def _with_anomaly_flag(sales: DataFrame, multiplier: float) -> DataFrame:
    return with_columns(
        with_bounds(sales, multiplier), is_anomalous_price=is_outlier("price_per_sqm")
    )
