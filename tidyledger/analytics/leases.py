"""Lease consistency checks and remaining-lease summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidyledger.analytics.sales import BUILDING_KEYS
from tidyledger.functions.lease import months_left, stated_months
from tidyledger.operators.frames import aggregate, aggregate_by_sorting, with_columns
from tidyledger.operators.lookup import lookup


def check_stated_leases(transactions: DataFrame, lease_years: int = 99) -> DataFrame:
    """Compare the computed remaining lease at each sale with the source value, tolerating differences under a year."""
    remaining_months_expr = months_left(
        "lease_commence_date", "month_date", str(lease_years)
    )
    lease_months = transactions.selectExpr(
        "txn_id",
        f"if(lease_commence_date BETWEEN 1 AND 9999, {remaining_months_expr}, NULL) AS months_at_sale",
        f"{stated_months('remaining_lease')} AS stated_months",
        "remaining_lease",
    )
    verdict_expr = """CASE
        WHEN months_at_sale IS NULL THEN 'NOT_COMPUTABLE'
        WHEN nvl(trim(remaining_lease), '') = '' THEN 'NOT_STATED'
        WHEN stated_months IS NULL THEN 'UNREADABLE'
        WHEN abs(months_at_sale - stated_months) < 12 THEN 'AGREES'
        ELSE 'DIFFERS'
    END"""
    return with_columns(lease_months, verdict=verdict_expr).drop("remaining_lease")


def summarize_remaining_leases(
    transactions: DataFrame, configs: DataFrame
) -> DataFrame:
    """Count sales by town and decades of remaining lease, using each config's as-of date and lease length.

    Sales are pre-aggregated by town and lease start year, then joined to the configs whose as-of year is no earlier.
    """
    cohorts = aggregate(
        transactions.where("town IS NOT NULL"),
        ["town", "lease_commence_date"],
        sales="count(*)",
    )
    config_years = configs.where("year(as_of_date) > 0").selectExpr(
        "config_id",
        "lease_years",
        "as_of_date",
        "explode(sequence(1L, year(as_of_date))) AS lease_commence_date",
    )
    remaining_leases = with_columns(
        cohorts.join(config_years, "lease_commence_date"),
        months=months_left("lease_commence_date", "as_of_date", "lease_years"),
    )
    return aggregate(
        remaining_leases,
        ["config_id", "town", "months div 120 AS decades_left"],
        sale_count="sum(sales)",
        expired_count="sum(if(months = 0, sales, 0))",
        min_months="min(months)",
        max_months="max(months)",
    )


def find_lease_conflicts(transactions: DataFrame) -> DataFrame:
    """Return sales whose lease year differs from their building's most frequent one; ties go to the earliest year."""
    sales = transactions.selectExpr(
        "txn_id", *BUILDING_KEYS, "lease_commence_date"
    ).dropna()
    year_counts = aggregate(
        sales, [*BUILDING_KEYS, "lease_commence_date"], sales="count(*)"
    )
    buildings = aggregate_by_sorting(
        year_counts,
        BUILDING_KEYS,
        usual_year="min_by(lease_commence_date, struct(-sales, lease_commence_date))",
        usual_rows="max(sales)",
        building_rows="sum(sales)",
    )
    inconsistent_buildings = buildings.where("usual_rows < building_rows")
    return lookup(sales, inconsistent_buildings, BUILDING_KEYS, "inner").where(
        "lease_commence_date <> usual_year"
    )
