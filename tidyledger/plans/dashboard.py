"""Dashboard extracts of the cleaned data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tidyledger.functions.identifiers import packed_hash
from tidyledger.operators.frames import comma_join
from tidyledger.operators.lookup import lookup
from tidyledger.operators.quantiles import median, summarize
from tidyledger.schema import YEARLY_PEER_KEYS
from tidyledger.sinks.catalog import PARTITION_COLUMNS, ZoneCatalog

_GROUP_KEYS = (*PARTITION_COLUMNS, "town", "flat_type")
# The filter references only partition columns, so partition pruning skips all other months.
_MONTH_RANGE_FILTER = "resale_year * 100 + resale_month BETWEEN :first AND :last"

_UNIT_PRICES_SQL = f"SELECT {comma_join(_GROUP_KEYS)}, price_per_sqm FROM IDENTIFIER(:hashed) WHERE {_MONTH_RANGE_FILTER}"
_MONTHLY_METRICS_SQL = f"""
    WITH sales AS (
        SELECT {comma_join(_GROUP_KEYS)},
               count(*) AS sale_count,
               count_if(is_anomalous_price) AS anomaly_count,
               avg(resale_price) AS mean_price,
               count(DISTINCT {packed_hash("hashed_resale_identifier")}) AS distinct_hashes
        FROM IDENTIFIER(:hashed) WHERE {_MONTH_RANGE_FILTER} GROUP BY ALL
    ), failures AS (
        SELECT {comma_join(_GROUP_KEYS)}, count(*) AS failed_rows
        FROM IDENTIFIER(:failed) WHERE {_MONTH_RANGE_FILTER} GROUP BY ALL
    )
    SELECT sales.*, nvl(failed_rows, 0) AS failed_count
    FROM sales LEFT JOIN failures USING ({comma_join(_GROUP_KEYS)})
"""


def build_monthly_report(
    catalog: ZoneCatalog, first_month: date, last_month: date
) -> DataFrame:
    """Query the published tables for sales, price and failure metrics by month, town and flat type.

    The median is computed separately, because the SQL aggregate would collect each group in a single task.
    """
    query_params = {
        "hashed": catalog.name("hashed"),
        "failed": catalog.name("failed"),
        "first": first_month.year * 100 + first_month.month,
        "last": last_month.year * 100 + last_month.month,
    }
    metrics, prices = (
        catalog.spark.sql(sql, query_params)
        for sql in (_MONTHLY_METRICS_SQL, _UNIT_PRICES_SQL)
    )
    medians = summarize(
        prices, _GROUP_KEYS, median_price_per_sqm=median("price_per_sqm")
    )
    return lookup(metrics, medians, _GROUP_KEYS).selectExpr(
        *_GROUP_KEYS,
        "sale_count",
        "anomaly_count",
        "mean_price",
        "median_price_per_sqm",
        "distinct_hashes",
        "failed_count",
    )


def price_rollup(cleaned: DataFrame) -> DataFrame:
    """Compute volumes, anomalies and exact medians over a cube of year, town and flat type; null means all values."""
    grouping_sets = cleaned.selectExpr(
        "*", f"explode(sequence(0, {2 ** len(YEARLY_PEER_KEYS) - 1})) AS subset"
    )
    dimension_exprs = (
        f"if(getbit(subset, {bit}) = 1, {name}, NULL) AS {name}"
        for bit, name in enumerate(YEARLY_PEER_KEYS)
    )
    return summarize(
        grouping_sets.selectExpr(
            *dimension_exprs, "is_anomalous_price", "resale_price", "price_per_sqm"
        ),
        YEARLY_PEER_KEYS,
        sale_count="count(*)",
        anomaly_count="count_if(is_anomalous_price)",
        price_total="sum(resale_price)",
        median_price=median("resale_price"),
        median_price_per_sqm=median("price_per_sqm"),
    )
