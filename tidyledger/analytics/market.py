"""Price levels, trends and rankings. Each report takes the output of `get_valid_sales`.

Sales are pre-aggregated to one row per group and period, so window functions only process aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidyledger.analytics.anomalies import SKETCH_ACCURACY
from tidyledger.analytics.sales import MARKET_KEYS
from tidyledger.functions.months import month_start
from tidyledger.functions.storeys import lowest_floor
from tidyledger.operators.frames import aggregate, comma_join, union_all, with_columns
from tidyledger.operators.lookup import Lookup, lookup
from tidyledger.operators.quantiles import median, summarize
from tidyledger.schema import YEARLY_PEER_KEYS

_PERCENTILES = (5, 25, 50, 75, 95)


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Summarize monthly sales and prices by town and flat type, with month-over-month and year-over-year ratios."""
    monthly_stats = summarize(
        sales,
        [*MARKET_KEYS, "sale_month"],
        sale_count="count(*)",
        turnover="sum(resale_price)",
        median_price=median("resale_price"),
    )

    def build_window(start_offset: int, end_offset: int) -> str:
        frame = f"RANGE BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING"
        return (
            f"OVER (PARTITION BY {comma_join(MARKET_KEYS)} ORDER BY sale_month {frame})"
        )

    return monthly_stats.selectExpr(
        *MARKET_KEYS,
        f"{month_start('sale_month')} AS month_date",
        "sale_count",
        "turnover / sale_count AS mean_price",
        "median_price",
        f"median_price / max(median_price) {build_window(1, 1)} AS ratio_to_last_month",
        f"median_price / max(median_price) {build_window(12, 12)} AS ratio_to_last_year",
        f"sum(sale_count) {build_window(11, 0)} AS sales_12m",
        f"sum(turnover) {build_window(11, 0)} / sum(sale_count) {build_window(11, 0)} AS mean_price_12m",
    )


def rank_towns(sales: DataFrame) -> DataFrame:
    """Rank towns by median price per year and flat type, with the previous year's rank and the highest-priced sale."""
    town_stats = summarize(
        sales,
        YEARLY_PEER_KEYS,
        sale_count="count(*)",
        median_price=median("resale_price"),
        top_price="max(resale_price)",
        top_txn_id="min_by(txn_id, struct(-resale_price, txn_id))",
    )
    ranked = with_columns(
        town_stats,
        price_rank="rank() OVER (PARTITION BY year, flat_type ORDER BY median_price DESC)",
    )
    previous_year_window = "PARTITION BY town, flat_type ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return ranked.selectExpr(
        "year",
        "flat_type",
        "town",
        "sale_count",
        "median_price",
        "price_rank",
        f"max(price_rank) OVER ({previous_year_window}) AS previous_rank",
        "top_price",
        "top_txn_id",
    )


def compute_price_premiums(sales: DataFrame, lease_years: int = 99) -> DataFrame:
    """Compute unit price premiums relative to the peer median, by storey band and by decade of remaining lease."""
    peer_medians = summarize(
        sales, YEARLY_PEER_KEYS, peer_median=median("price_per_sqm")
    )
    lease_band_expr = f"""CASE WHEN lease_commence_date BETWEEN 1 AND year
        THEN int(greatest(lease_commence_date + {lease_years} - year, 0) div 10 * 10) END"""
    premiums = lookup(sales, peer_medians, YEARLY_PEER_KEYS).selectExpr(
        "try_divide(price_per_sqm, peer_median) AS premium",
        f"stack(2, 'storey', {lowest_floor('storey_range')}, 'lease', {lease_band_expr}) AS (factor, band)",
    )
    return summarize(
        premiums.where("band IS NOT NULL"),
        ["factor", "band"],
        sale_count="count(*)",
        median_premium=median("premium"),
    )


def fixed_weight_index(sales: DataFrame, base_year: int = 2012) -> DataFrame:
    """Compute a quarterly price index with fixed base-year weights for each town and flat type."""
    base_stats = summarize(
        sales.where(f"year = {base_year}"),
        MARKET_KEYS,
        weight="count(*)",
        base=median("price_per_sqm"),
    )
    strata = Lookup(base_stats, MARKET_KEYS)
    quarterly_stats = summarize(
        with_columns(sales, quarter_start="trunc(month_date, 'quarter')"),
        [*MARKET_KEYS, "quarter_start"],
        sales="count(*)",
        level=median("price_per_sqm"),
    )
    # Union in the strata table to produce an extra row with a null quarter that holds the total weight.
    index = aggregate(
        union_all([strata.join(quarterly_stats, "inner"), strata.table]),
        ["quarter_start"],
        strata="count(*)",
        sale_count="sum(sales)",
        price_index="100 * sum(weight * try_divide(level, base)) / sum(weight)",
        weight="sum(weight)",
    )
    with_coverage = with_columns(index, weight_covered="weight / max(weight) OVER ()")
    return with_coverage.where("quarter_start IS NOT NULL").drop("weight")


def percentile_bands(sales: DataFrame) -> DataFrame:
    """Compute approximate unit price percentiles over a cube of year and town; a null key means all values."""
    fractions = comma_join(f"{percent / 100}D" for percent in _PERCENTILES)
    groups = sales.cube("year", "town").agg(
        expr("count(*) AS sale_count"),
        expr(
            f"percentile_approx(price_per_sqm, array({fractions}), {SKETCH_ACCURACY}) AS bands"
        ),
    )
    percentile_exprs = (
        f"bands[{index}] AS p{percent:02d}"
        for index, percent in enumerate(_PERCENTILES)
    )
    return groups.selectExpr("year", "town", "sale_count", *percentile_exprs)
