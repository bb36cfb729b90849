"""Market reports for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyledger.analytics import market, repeat_sales
from tidyledger.analytics.comparables import value_by_comparables
from tidyledger.plans import dashboard
from tidyledger.queries.common import load_sales, load_zones


def price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cleaned zone's volumes, prices and anomalies for every combination of year, town and flat type."""
    return dashboard.price_rollup(load_zones(spark, data_dir).cleaned)


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and prices by town, flat type and month, with month-over-month and year-over-year changes."""
    return market.monthly_trend(load_sales(spark, data_dir))


def town_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank towns by median price for each year and flat type."""
    return market.rank_towns(load_sales(spark, data_dir))


def storey_and_lease_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price premiums and discounts relative to the peer group, by storey and by remaining lease."""
    return market.compute_price_premiums(load_sales(spark, data_dir))


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly fixed-weight price index that controls for changes in the mix of towns and flat types."""
    return market.fixed_weight_index(load_sales(spark, data_dir))


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate unit price percentile bands by year and town, with totals."""
    return market.percentile_bands(load_sales(spark, data_dir))


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each sale with the previous sale of a comparable flat in the same building."""
    return repeat_sales.build_sale_pairs(load_sales(spark, data_dir))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monthly price index to repeat sales of comparable flats."""
    return repeat_sales.price_index(repeat_sale_pairs(spark, data_dir))


def comparable_sales_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sale's price from the five most similar recent sales on the same street."""
    valuations = value_by_comparables(load_sales(spark, data_dir))
    return valuations.selectExpr(
        "txn_id", "comparable_ids", "estimated_price", "price_ratio"
    )
