"""Streaming jobs return the same results regardless of batch boundaries, arrival order, duplicates or restarts."""

import os
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import CsvFile
from tests.support import (
    CONFIG,
    BASE_TIMESTAMP,
    append_to_table,
    assert_same_rows,
    column,
    csv_bytes,
    make_df,
    select_columns,
    records,
)
from tidyledger.sources.tables import stream_table
from tidyledger.streaming.deliveries import CategoryFrequencyJob
from tidyledger.streaming.files import FileIngestJob, stream_file_metadata

LATE_TIMESTAMP = BASE_TIMESTAMP - timedelta(days=400)
ON_TIME_RECORDS = [
    row | {"published_at": BASE_TIMESTAMP}
    for row in records(
        {"resale_price": "400000"},
        {"block": "2"},
        {"town": "Newtown"},
        {"month": "2001-01"},
        {"month": "2013-01"},
        {"month": "2013-01"},
    )
]
LATE_RECORDS = [
    row | {"published_at": LATE_TIMESTAMP, "source_file": "b.csv"}
    for row in records(
        {"resale_price": "900000"}, {"block": "2"}, {"town": " NEWTOWN", "block": ""}
    )
]


@pytest.fixture(scope="module")
def last_run(spark):
    return make_df(
        spark,
        records({"resale_price": "440000"}, {"block": "5", "resale_price": "460000"}),
        "resale_records",
    )


def crash_after_writing(job, stream_df):
    """Fail a micro-batch after it writes its outputs but before Spark commits it to the checkpoint."""
    write_batch = job.write_batch

    def write_then_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise RuntimeError("power cut")

    job.write_batch = write_then_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up(stream_df)
    job.write_batch = write_batch


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a runner that feeds a job one file, then late and duplicate records in a retried micro-batch."""

    def run_job(job):
        append_to_table(
            tmp_path, "resale_deliveries", ON_TIME_RECORDS + ON_TIME_RECORDS[:1]
        )
        stream_df = stream_table(spark, str(tmp_path), "resale_deliveries")
        job.catch_up(stream_df)
        append_to_table(tmp_path, "resale_deliveries", LATE_RECORDS + ON_TIME_RECORDS)
        crash_after_writing(job, stream_df)
        job.catch_up(stream_df)
        return job

    return run_job


def test_category_frequency_handles_late_data_duplicates_and_retries(
    spark, tmp_path, deliver
):
    job = deliver(CategoryFrequencyJob(spark, str(tmp_path), CONFIG))
    expected = [
        {
            "value": "NEWTOWN",
            "row_count": 2,
            "first_seen": LATE_TIMESTAMP,
            "in_domain": True,
            "in_domain_since": BASE_TIMESTAMP,
        },
        {
            "value": "TORVANE",
            "row_count": 7,
            "first_seen": LATE_TIMESTAMP,
            "in_domain": True,
            "in_domain_since": LATE_TIMESTAMP,
        },
    ]
    assert_same_rows(
        job.read().where("column_name = 'town'").drop("column_name"), expected
    )


def test_incoming_files_are_staged_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing zone"
    first_csv = csv_bytes({})
    second_csv = csv_bytes({"month": "2001-01"}, {})
    (landing_dir / "deep").mkdir(parents=True)
    (landing_dir / "a.csv").write_bytes(first_csv)
    job = FileIngestJob(spark, str(tmp_path / "out"), CONFIG)
    stream_df = stream_file_metadata(spark, str(landing_dir))
    job.catch_up(stream_df)
    for name, content in {
        "deep/100% a+b.csv": second_csv,
        "broken.csv": b'month\n"',
        "notes.txt": first_csv,
    }.items():
        (landing_dir / name).write_bytes(content)
        os.utime(landing_dir / name, (LATE_TIMESTAMP.timestamp(),) * 2)
    crash_after_writing(job, stream_df)
    job.catch_up(stream_df)

    expected = (
        CsvFile(first_csv, path="a.csv").records
        + CsvFile(second_csv, path="deep/100% a+b.csv").records[1:]
    )
    assert_same_rows(job.staging.read(), expected)
    assert column(job.raw.read(), "content", by="path") == [first_csv, second_csv]
    assert select_columns(job.refused.read(), "path", "status") == [
        {"path": "broken.csv", "status": "UNREADABLE"}
    ]
