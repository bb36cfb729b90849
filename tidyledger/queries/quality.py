"""Profiles and data-quality reports on `resale_records`."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidyledger.operators import profiling, sketches
from tidyledger.operators.frames import union_all
from tidyledger.plans import coverage, identity, repairs, reports, stages
from tidyledger.plans.ordering import build_previews
from tidyledger.plans.profiles import Profiles
from tidyledger.queries.common import (
    DEFAULT_CONFIG,
    load_staging_master,
    resolve_output_dir,
    load_records,
    stored,
    load_zones,
)
from tidyledger.schema import CATEGORY_FIELDS, LINEAGE_COLUMNS, MONTHLY_PEER_KEYS
from tidyledger.session import run_concurrently
from tidyledger.storage import materialize


def column_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the data type and the row, null and exact distinct counts of each staged column."""
    return Profiles(load_staging_master(spark, data_dir)).write_columns(
        resolve_output_dir(spark, output_dir)
    )


def category_distributions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the count of every raw category value, ranked by frequency."""
    counts = Profiles(load_staging_master(spark, data_dir)).write_distributions(
        resolve_output_dir(spark, output_dir)
    )
    return profiling.with_frequency_rank(counts)


def rarest_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten least frequent values of each categorical column, which are mostly misspellings."""
    return profiling.rarest_values(
        load_staging_master(spark, data_dir), CATEGORY_FIELDS
    )


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each town, flat type and model, and report whether it meets the acceptance threshold."""
    return reports.category_domains(
        load_staging_master(spark, data_dir), DEFAULT_CONFIG
    )


def rare_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely accepted spelling for each rejected category value."""
    return reports.suggest_categories(
        materialize(category_domains(spark, data_dir), "domains")
    )


def category_drift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year distribution drift in each categorical column to detect coding changes."""
    return reports.category_drift(load_staging_master(spark, data_dir), DEFAULT_CONFIG)


def failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed rows by failure reason."""
    return reports.failure_summary(load_zones(spark, data_dir).failed)


def failed_value_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw source value for each validation rule violation."""
    return reports.failed_values(load_staging_master(spark, data_dir), DEFAULT_CONFIG)


def rescued_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid rows that pass validation after normalizing formats and correcting single typos."""
    return repairs.repair_invalid_rows(
        load_staging_master(spark, data_dir), DEFAULT_CONFIG
    )


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's staged row count with surrounding months to detect missing or duplicated files."""
    return coverage.monthly_coverage(
        load_staging_master(spark, data_dir), DEFAULT_CONFIG
    )


def source_file_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files supersede which during deduplication, to find sources that repeat or correct each other."""
    return coverage.file_overlaps(load_zones(spark, data_dir, reused=True))


def review_load_by_multiplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales flagged at several IQR multipliers, to help choose one with a manageable review workload."""
    return reports.review_workload(load_zones(spark, data_dir).sales)


def review_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify flagged sales as decimal point errors, extreme outliers or borderline outliers."""
    zones = load_zones(spark, data_dir)
    return repairs.triage_prices(zones.sales, zones.price_bounds)


def notation_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned sales that differ from another only in formatting, which exact-key deduplication misses."""
    return identity.find_notation_duplicates(load_zones(spark, data_dir).sales)


def source_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source file's records by outcome to identify the lowest-quality sources."""
    return reports.source_reconciliation(
        load_records(spark, data_dir), load_zones(spark, data_dir, reused=True)
    )


def identifier_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales whose resale identifier is not unique."""
    return reports.identifier_collisions(
        load_zones(spark, data_dir).identified
    ).selectExpr(
        *LINEAGE_COLUMNS,
        *MONTHLY_PEER_KEYS,
        "block",
        "resale_price",
        "resale_identifier",
        "sharing_count",
    )


def identifier_collision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales, distinct identifiers, distinct hashes and sales that share an identifier."""
    return reports.collision_summary(load_zones(spark, data_dir).identified)


def unique_resale_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a sequence number to each sale's resale identifier for consumers that need a unique key."""
    sale_identifiers = load_zones(spark, data_dir).identified.selectExpr(
        *LINEAGE_COLUMNS, "month_date", "resale_identifier"
    )
    return identity.with_unique_identifier(sale_identifiers)


def hashed_zone_disclosure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales in the hashed zone at risk of re-identification, to decide which columns can be shared."""
    return identity.disclosure_risk(
        stages.with_unit_price(load_zones(spark, data_dir).identified)
    )


def zone_previews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the first rows of each stage with their report columns, and return their union on the common columns."""
    previews = build_previews(load_zones(spark, data_dir, reused=True))
    output_dir = f"{resolve_output_dir(spark, output_dir)}/previews"
    saved_previews = run_concurrently(
        spark,
        [partial(stored, rows, output_dir, name) for name, rows in previews.items()],
    )
    return union_all(
        rows.selectExpr(
            f"'{name}' AS preview",
            "position",
            *LINEAGE_COLUMNS,
            "month",
            "town",
            "flat_type",
        )
        for name, rows in zip(previews, saved_previews)
    )


def review_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 25 rows for each failure or review reason."""
    return reports.audit_sample(load_zones(spark, data_dir, reused=True))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and approximate distinct counts for every column in a single scan of all records."""
    return sketches.approx_profile(load_records(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streets, blocks and prices that occur in at least 0.2% of all records, to detect skew and placeholders."""
    return sketches.frequent_values(
        load_records(spark, data_dir), ["street_name", "block", "resale_price"]
    )


def approx_identifier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct identifier counts to monitor collision growth."""
    counts = sketches.approx_running_distinct(
        load_zones(spark, data_dir).identified, "month_date", "resale_identifier"
    )
    return counts.withColumnRenamed("period_estimate", "month_estimate")
