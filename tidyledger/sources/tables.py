"""Schemas and readers for the Parquet tables in a data directory, each stored as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyledger.schema import FIELDS

_NUMBER_TYPES = {
    "floor_area_sqm": "double",
    "lease_commence_date": "bigint",
    "resale_price": "double",
}
_TEXT_FIELDS_DDL = ", ".join(f"{name} string" for name in FIELDS)
_TYPED_FIELDS_DDL = ", ".join(
    f"{name} {_NUMBER_TYPES.get(name, 'string')}" for name in FIELDS
)
_RECORDS_SCHEMA = f"{_TEXT_FIELDS_DDL}, source_file string, source_row_number bigint"
_FILES_SCHEMA = "path string, modified_at timestamp, content binary"

SCHEMAS = {
    "resale_records": _RECORDS_SCHEMA,
    "resale_deliveries": f"{_RECORDS_SCHEMA}, published_at timestamp",
    "flat_transactions": f"txn_id bigint, {_TYPED_FIELDS_DDL}, month_date date",
    "source_files": _FILES_SCHEMA,
    "source_archives": _FILES_SCHEMA,
    "source_downloads": "download_id bigint, path string, fetched_at timestamp, content binary",
    "run_configs": (
        "config_id bigint, start_month string, end_month string, lease_years int, "
        "minimum_category_frequency int, anomaly_iqr_multiplier double, as_of_date date"
    ),
}

BYTES_PER_MICRO_BATCH = 16 << 30


def get_table_path(data_dir: str, name: str) -> str:
    """Return the table's Parquet path."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that picks up new Parquet files as they are added."""
    # The file stream source treats a plain path as a directory; a glob pattern can also match a single file.
    pattern = get_table_path(data_dir, "{" + name + "}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", BYTES_PER_MICRO_BATCH)
        .parquet(pattern)
    )
