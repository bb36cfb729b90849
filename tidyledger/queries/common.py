"""Shared configuration and I/O helpers for the built-in queries."""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidyledger.analytics.sales import get_valid_sales
from tidyledger.config import RunConfig
from tidyledger.plans.refresh import ZoneKeeper
from tidyledger.plans.stages import build_staging_master
from tidyledger.plans.zones import Zones
from tidyledger.sinks.catalog import ZoneCatalog
from tidyledger.sources.tables import read_table
from tidyledger.storage import create_scratch_dir

# Pin the as-of date so that results are reproducible regardless of the run date.
DEFAULT_CONFIG = RunConfig(as_of_date=date(2026, 7, 18))


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scanned records from `resale_records`."""
    return read_table(spark, data_dir, "resale_records")


def load_staging_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging master from `resale_records`."""
    return build_staging_master(load_records(spark, data_dir), DEFAULT_CONFIG)


def load_zones(spark: SparkSession, data_dir: str, *, reused: bool = False) -> Zones:
    """Build the zones from `resale_records`."""
    return Zones(load_staging_master(spark, data_dir), DEFAULT_CONFIG, reused=reused)


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed transactions from `flat_transactions`."""
    return read_table(spark, data_dir, "flat_transactions")


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid sales from `flat_transactions`."""
    return get_valid_sales(load_transactions(spark, data_dir))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, or a new scratch directory if it is not set."""
    return output_dir or create_scratch_dir(spark, "output")


def get_zone_catalog(spark: SparkSession, output_dir: str) -> ZoneCatalog:
    """Return the catalog of zones published in `output_dir`, deriving the database name from a hash of the path."""
    database = f"resale_{hashlib.sha256(output_dir.encode()).hexdigest()[:12]}"
    return ZoneCatalog(spark, database, f"{output_dir}/processed")


def get_zone_keeper(spark: SparkSession, output_dir: str | None) -> ZoneKeeper:
    """Return a `ZoneKeeper` for the zones published in `output_dir`, defaulting to a new scratch directory."""
    output_dir = resolve_output_dir(spark, output_dir)
    return ZoneKeeper(get_zone_catalog(spark, output_dir), output_dir)


def stored(rows: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write `rows` as the Parquet dataset `name` and read them back."""
    path = f"{resolve_output_dir(rows.sparkSession, output_dir)}/{name}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
