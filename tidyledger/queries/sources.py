"""Queries over source files, archives and downloads, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyledger.plans import downloads
from tidyledger.plans.intake import Intake, schema_report, select_files, take_snapshot
from tidyledger.queries.common import DEFAULT_CONFIG, resolve_output_dir, stored
from tidyledger.sinks.raw import VersionedRawZone, read_snapshot
from tidyledger.sources.archives import list_members
from tidyledger.sources.csv_scan import read_records
from tidyledger.sources.files import FileSet, compute_checksums
from tidyledger.sources.folders import open_archives, open_input, write_files
from tidyledger.sources.tables import read_table, get_table_path


def _open_source_files(spark: SparkSession, data_dir: str) -> FileSet:
    return open_input(spark, get_table_path(data_dir, "source_files"))


def csv_record_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all CSV files, aligned by header name, with their source file and row number."""
    return read_records(_open_source_files(spark, data_dir))


def source_file_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV file's month range and whether the file is selected for the configured period."""
    return select_files(_open_source_files(spark, data_dir), DEFAULT_CONFIG).selectExpr(
        "path",
        "record_count",
        "unparsed_count",
        "in_period_count",
        "first_month",
        "last_month",
        "selected",
    )


def source_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header of each selected file, with its missing and extra columns."""
    files = _open_source_files(spark, data_dir)
    return schema_report(files, select_files(files, DEFAULT_CONFIG))


def raw_zone_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot the selected files byte for byte, and return the size and checksum of each stored file."""
    path = f"{resolve_output_dir(spark, output_dir)}/raw"
    take_snapshot(_open_source_files(spark, data_dir), path, DEFAULT_CONFIG)
    snapshot = read_snapshot(spark, path)
    return compute_checksums(snapshot).selectExpr(
        "path",
        f"{snapshot.base_name} AS source_file",
        "modified_at",
        "byte_length",
        "sha256",
    )


def raw_zone_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the raw zone to a plain folder of CSV files, and return the staging master read from that folder."""
    output_dir = resolve_output_dir(spark, output_dir)
    take_snapshot(
        _open_source_files(spark, data_dir), f"{output_dir}/raw", DEFAULT_CONFIG
    )
    write_files(read_snapshot(spark, f"{output_dir}/raw"), f"{output_dir}/restored")
    return (
        Intake(open_input(spark, f"{output_dir}/restored"), DEFAULT_CONFIG)
        .require_runnable()
        .accepted.master
    )


def archive_member_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV members of every archive, with size and checksum."""
    return list_members(read_table(spark, data_dir, "source_archives")).selectExpr(
        "path AS archive_path",
        "member_path",
        "source_file",
        "position",
        "byte_length",
        "sha256",
    )


def archive_staging_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the staging master of all archives, with lineage down to archive, member and record."""
    intake = Intake(
        open_archives(spark, get_table_path(data_dir, "source_archives")),
        DEFAULT_CONFIG,
    ).require_runnable()
    return stored(
        intake.accepted.master.withColumnRenamed("path", "archive_path"),
        output_dir,
        "staging",
    )


def input_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a run would accept each download, with the rejection reason if not."""
    return downloads.Preflight(
        read_table(spark, data_dir, "source_downloads"), DEFAULT_CONFIG
    ).statuses.drop("fetched_at")


def raw_zone_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the downloads into the versioned raw zone, and return the version history of every path."""
    raw_zone = VersionedRawZone(spark, f"{resolve_output_dir(spark, output_dir)}/raw")
    raw_zone.load(read_table(spark, data_dir, "source_downloads"))
    return raw_zone.versions()


def source_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, repriced, added and removed records for each valid download."""
    return downloads.count_version_changes(
        read_table(spark, data_dir, "source_downloads"), DEFAULT_CONFIG
    )
