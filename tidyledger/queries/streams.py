"""Streaming jobs that run until all available data in their source table is processed.

When called again with the same `output_dir`, each job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tidyledger.plans import stages
from tidyledger.plans.deliveries import categories_of_run
from tidyledger.plans.zones import Zones
from tidyledger.queries.common import (
    DEFAULT_CONFIG,
    load_staging_master,
    resolve_output_dir,
    load_records,
)
from tidyledger.sources.tables import stream_table
from tidyledger.streaming.deliveries import (
    CategoryFrequencyJob,
    FailureRateAlertJob,
    HighestPriceJob,
    PeerMeanPriceJob,
    PriceScreeningJob,
    QuarantineJob,
)
from tidyledger.streaming.files import FileIngestJob

Job = TypeVar(
    "Job", QuarantineJob, HighestPriceJob, PeerMeanPriceJob, FailureRateAlertJob
)


def _run_until_caught_up(
    kind: type[Job], spark: SparkSession, data_dir: str, output_dir: str | None
) -> Job:
    categories = categories_of_run(load_records(spark, data_dir), DEFAULT_CONFIG)
    job = kind(spark, resolve_output_dir(spark, output_dir), categories, DEFAULT_CONFIG)
    job.catch_up(stream_table(spark, data_dir, "resale_deliveries"))
    return job


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each valid CSV file in `source_files` exactly once, and return the staging table."""
    job = FileIngestJob(spark, resolve_output_dir(spark, output_dir), DEFAULT_CONFIG)
    job.catch_up(stream_table(spark, data_dir, "source_files"))
    return job.staging.read()


def stream_validate_and_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize every delivered record and classify it as accepted, quarantined or skipped."""
    return _run_until_caught_up(QuarantineJob, spark, data_dir, output_dir).read()


def stream_keep_highest_price(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate deliveries to the highest-priced record per sale, with each sale's record count."""
    return (
        _run_until_caught_up(HighestPriceJob, spark, data_dir, output_dir)
        .winners.read()
        .drop("month_date")
    )


def stream_peer_mean_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the mean price and price code of the delivered sales by month, town and flat type."""
    return _run_until_caught_up(
        PeerMeanPriceJob, spark, data_dir, output_dir
    ).means.read()


def stream_failure_alarms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the record failure rate per publication day, with an alert when it exceeds 20%."""
    return _run_until_caught_up(
        FailureRateAlertJob, spark, data_dir, output_dir
    ).days.read()


def stream_category_domains(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the frequency of each delivered category and when it reached the acceptance threshold."""
    job = CategoryFrequencyJob(
        spark, resolve_output_dir(spark, output_dir), DEFAULT_CONFIG
    )
    job.catch_up(stream_table(spark, data_dir, "resale_deliveries"))
    return job.read()


def stream_price_screening(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each accepted record's unit price against the bounds from the batch run."""
    categories = categories_of_run(load_records(spark, data_dir), DEFAULT_CONFIG)
    bounds = stages.price_bounds(
        Zones(load_staging_master(spark, data_dir), DEFAULT_CONFIG, categories).sales,
        DEFAULT_CONFIG,
        reused=True,
    )
    job = PriceScreeningJob(
        spark, resolve_output_dir(spark, output_dir), categories, DEFAULT_CONFIG, bounds
    )
    job.catch_up(stream_table(spark, data_dir, "resale_deliveries"))
    return job.screened.read()
