"""Source coverage checks that detect missing months and overlapping files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidyledger.config import RunConfig, RunExpressions
from tidyledger.operators.frames import aggregate, union_all, with_columns
from tidyledger.operators.lookup import lookup
from tidyledger.plans.stages import SALE_MONTH
from tidyledger.plans.zones import Zones
from tidyledger.schema import SALE_KEY


def monthly_coverage(
    master: DataFrame, config: RunConfig, radius_months: int = 6, factor: int = 2
) -> DataFrame:
    """Count staged rows and files for every month of the period, and compare row counts to a centered rolling median.

    `verdict` is MISSING, LOW, HIGH or USUAL. Row-level validation cannot detect a file that is missing
    or loaded twice, but either changes the affected months' row counts by about `factor` or more.
    """
    run_exprs = RunExpressions.of(config)
    counts_by_file = aggregate(master, ["month", "source_file"], records="count(*)")
    counts_in_period = with_columns(counts_by_file, month_date=SALE_MONTH).where(
        run_exprs.covers("month_date")
    )
    calendar = master.sparkSession.sql(
        f"SELECT explode(sequence({run_exprs.first_month}, {run_exprs.last_month}, INTERVAL 1 MONTH)) AS month_date"
    )
    monthly_counts = aggregate(
        union_all([counts_in_period, calendar]),
        ["month_date"],
        row_count="nvl(sum(records), 0)",
        file_count="count(DISTINCT source_file)",
    )
    window = f"ORDER BY month_date ROWS BETWEEN {radius_months} PRECEDING AND {radius_months} FOLLOWING"
    verdict_expr = f"""CASE
        WHEN row_count = 0 THEN 'MISSING'
        WHEN row_count * {factor} <= usual_rows THEN 'LOW'
        WHEN row_count >= usual_rows * {factor} THEN 'HIGH'
        ELSE 'USUAL'
    END"""
    return with_columns(
        with_columns(
            monthly_counts, usual_rows=f"percentile(row_count, 0.5) OVER ({window})"
        ),
        verdict=verdict_expr,
    )


def file_overlaps(zones: Zones) -> DataFrame:
    """Count dropped duplicates per `source_file` and `winning_file`, and how many match the surviving row's price.

    Many equal prices indicate that one file duplicates the other; many lower prices indicate a correction.
    """
    duplicate_counts = aggregate(
        zones.duplicates, [*SALE_KEY, "source_file", "resale_price"], copies="count(*)"
    )
    sales_with_duplicates = lookup(
        zones.sales, zones.duplicates.selectExpr(*SALE_KEY).distinct(), SALE_KEY, "semi"
    )
    survivors = sales_with_duplicates.selectExpr(
        *SALE_KEY, "source_file AS winning_file", "resale_price AS winning_price"
    )
    return aggregate(
        lookup(duplicate_counts, survivors, SALE_KEY),
        ["source_file", "winning_file"],
        duplicate_rows="sum(copies)",
        equal_price_rows="sum(if(resale_price = winning_price, copies, 0))",
    )
