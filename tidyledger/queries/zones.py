"""Queries for each stage and zone of the cleaning job over `resale_records`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyledger.plans import manifest, stages
from tidyledger.plans.audit import audit
from tidyledger.plans.manifest import QUALITY_CHECKS, ROW_COUNTS
from tidyledger.plans.zones import Zones
from tidyledger.queries.common import (
    DEFAULT_CONFIG,
    load_staging_master,
    resolve_output_dir,
    load_records,
    stored,
    load_zones,
)
from tidyledger.storage import materialize


def staging_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with an in-period or unparseable month, from files that overlap the configured period."""
    return load_staging_master(spark, data_dir)


def standardized_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging master with normalized text, typed numeric columns and `month_date`."""
    return stages.standardize(load_staging_master(spark, data_dir))


def validation_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized rows that fail validation, with the codes of all violated rules."""
    return stages.validate(load_staging_master(spark, data_dir), DEFAULT_CONFIG).where(
        stages.IS_FAILED
    )


def valid_records_with_lease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows, including duplicates, with the remaining lease on the as-of date."""
    valid_df = stages.validate(
        load_staging_master(spark, data_dir), DEFAULT_CONFIG
    ).where(stages.IS_KEPT)
    return stages.with_remaining_lease(valid_df.drop("failure_reason"), DEFAULT_CONFIG)


def duplicate_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows rejected as duplicates of a higher-priced or earlier record of the same sale."""
    return load_zones(spark, data_dir).duplicates


def cleaned_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid sale, flagged if its price is an outlier for its year, town and flat type."""
    return load_zones(spark, data_dir).cleaned


def review_zone(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the sales flagged for manual review."""
    return stored(load_zones(spark, data_dir).review, output_dir, "review")


def failed_zone(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the invalid rows and rejected duplicates with their failure reasons."""
    return stored(load_zones(spark, data_dir).failed, output_dir, "failed")


def transformed_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sales with their nine-character resale identifier."""
    return load_zones(spark, data_dir).transformed


def hashed_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sales with the identifier replaced by its SHA-256 hash. Fails on a hash collision."""
    return load_zones(spark, data_dir).require_distinct_hashes().hashed


def run_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the run manifest, and return its parameters, sources, row counts and quality checks as one row."""
    records_df = load_records(spark, data_dir)
    sources = stages.select_sources(records_df, DEFAULT_CONFIG)
    zones = Zones(
        stages.build_staging_master(records_df, DEFAULT_CONFIG, sources),
        DEFAULT_CONFIG,
        reused=True,
    )
    metrics_df = materialize(audit(zones, sources.table), "audit")
    summary = manifest.summary_of(
        manifest.configuration_of(DEFAULT_CONFIG), metrics_df.first().asDict()
    )
    manifest.write_manifest(
        resolve_output_dir(spark, output_dir), summary, sources.table
    )
    manifest_df = manifest.with_configuration(
        manifest.with_source_files(metrics_df, sources.table), zones.terms
    )
    return manifest_df.selectExpr(
        "configuration.*", "source_files", *ROW_COUNTS, *QUALITY_CHECKS
    )
