"""Tests for the file, archive and download queries against a standard-library reference implementation."""

import json
from collections import Counter
from itertools import groupby, pairwise

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.brute_force import (
    REQUIRED,
    group_rows,
    in_period,
    flatten_records,
    sha256,
    stage_records,
    parse_month,
)
from tests.support import CONFIG, assert_same_rows, select_columns, read_rows
from tidyledger.queries import sources, streams
from tidyledger.schema import FIELDS


@pytest.fixture(scope="module")
def files(data_dir):
    return brute_force.read_folder_files(read_rows(data_dir, "source_files"))


@pytest.fixture(scope="module")
def members(data_dir):
    return [
        member
        for archive in read_rows(data_dir, "source_archives")
        for member in brute_force.read_archive_members(archive)
    ]


@pytest.fixture(scope="module")
def downloads(data_dir):
    """Return downloads oldest first, each with its preflight `status` and `selected` files."""
    rows = sorted(
        read_rows(data_dir, "source_downloads"),
        key=lambda row: (row["fetched_at"], row["download_id"]),
    )
    return [
        row | dict(zip(("status", "selected"), brute_force.preflight(row, CONFIG)))
        for row in rows
    ]


def group_valid_downloads(downloads):
    return group_rows(
        [row for row in downloads if row["status"] == "OK"], "path"
    ).values()


def with_archive_path(rows):
    return [
        {
            "archive_path" if name == "path" else name: value
            for name, value in row.items()
        }
        for row in rows
    ]


def test_csv_record_scan(spark, data_dir, files):
    assert_same_rows(sources.csv_record_scan(spark, data_dir), flatten_records(files))


def test_source_file_selection(spark, data_dir, files):
    def build_expected_row(file):
        months = [
            month for record in file.records if (month := parse_month(record["month"]))
        ]
        return file.origin | {
            "record_count": len(file.records),
            "unparsed_count": len(file.records) - len(months),
            "in_period_count": sum(in_period(month, CONFIG) for month in months),
            "first_month": min(months, default=None),
            "last_month": max(months, default=None),
            "selected": file.is_selected(CONFIG),
        }

    assert_same_rows(
        sources.source_file_selection(spark, data_dir), map(build_expected_row, files)
    )


def test_source_schema_report(spark, data_dir, files):
    def build_expected_row(file):
        return file.origin | {
            "file": file.name,
            "column_count": len(file.header),
            "columns": ", ".join(file.header),
            "has_remaining_lease": "remaining_lease" in file.header,
            "missing_required": sorted(REQUIRED - set(file.header)),
            "extra_columns": sorted(set(file.header) - set(FIELDS)),
        }

    expected = [build_expected_row(file) for file in files if file.is_selected(CONFIG)]
    assert_same_rows(sources.source_schema_report(spark, data_dir), expected)


def test_raw_zone_snapshot(spark, data_dir, files):
    modified_at_by_path = {
        row["path"]: row["modified_at"] for row in read_rows(data_dir, "source_files")
    }
    expected = [
        file.origin
        | {
            "source_file": file.name,
            "modified_at": modified_at_by_path[file.origin["path"]],
        }
        | {"byte_length": len(file.content), "sha256": sha256(file.content)}
        for file in files
        if file.is_selected(CONFIG)
    ]
    assert_same_rows(sources.raw_zone_snapshot(spark, data_dir), expected)


def test_raw_zone_replay(spark, data_dir, files, tmp_path):
    assert_same_rows(
        sources.raw_zone_replay(spark, data_dir, str(tmp_path)),
        stage_records(flatten_records(files), CONFIG),
    )
    restored = {
        str(path.relative_to(tmp_path / "restored")): path.read_bytes()
        for path in tmp_path.rglob("*.csv")
    }
    assert restored == {
        file.origin["path"]: file.content for file in files if file.is_selected(CONFIG)
    }


def test_stream_file_ingest(spark, data_dir, files):
    valid_files = [
        file
        for file in files
        if brute_force.preflight(file.origin | {"content": file.content}, CONFIG)[0]
        == "OK"
    ]
    assert_same_rows(
        streams.stream_file_ingest(spark, data_dir),
        stage_records(flatten_records(valid_files), CONFIG),
    )


def test_archive_member_listing(spark, data_dir, members):
    expected = [
        member.origin
        | {"source_file": member.name, "position": position}
        | {"byte_length": len(member.content), "sha256": sha256(member.content)}
        for _, archive_members in groupby(members, lambda member: member.origin["path"])
        for position, member in enumerate(archive_members, start=1)
    ]
    assert_same_rows(
        sources.archive_member_listing(spark, data_dir), with_archive_path(expected)
    )


def test_archive_staging_master(spark, data_dir, members):
    expected = with_archive_path(stage_records(flatten_records(members), CONFIG))
    assert_same_rows(sources.archive_staging_master(spark, data_dir), expected)


def test_input_preflight(spark, data_dir, downloads):
    def get_missing_columns(row):
        missing_columns = {
            name for file in row["selected"] for name in REQUIRED - set(file.header)
        }
        return {
            "missing_columns": (
                sorted(missing_columns) if row["status"] == "MISSING_COLUMNS" else []
            )
        }

    expected = select_columns(
        (row | get_missing_columns(row) for row in downloads),
        "download_id",
        "path",
        "status",
        "missing_columns",
    )
    assert_same_rows(sources.input_preflight(spark, data_dir), expected)


def test_raw_zone_versions(spark, data_dir, downloads):
    expected = []
    for (path,), fetches in group_rows(
        [row for row in downloads if row["content"] is not None], "path"
    ).items():
        versions = [
            list(group) for _, group in groupby(fetches, lambda row: row["content"])
        ]
        expected += [
            {
                "path": path,
                "version": version,
                "download_id": current_fetches[0]["download_id"],
                "valid_from": current_fetches[0]["fetched_at"],
                "valid_to": next_fetches and next_fetches[0]["fetched_at"],
                "fetch_count": len(current_fetches),
                "byte_length": len(current_fetches[0]["content"]),
                "sha256": sha256(current_fetches[0]["content"]),
            }
            for version, (current_fetches, next_fetches) in enumerate(
                pairwise([*versions, None]), start=1
            )
        ]
    assert_same_rows(sources.raw_zone_versions(spark, data_dir), expected)


def test_source_version_changes(spark, data_dir, downloads):
    def diff_versions(previous, current):
        old_counts, new_counts = (
            Counter(
                tuple(record[name] for name in FIELDS)
                for record in flatten_records(row["selected"])
            )
            for row in (previous, current)
        )
        removed_keys, added_keys = (
            Counter(record[:-1] for record in diff.elements())
            for diff in (old_counts - new_counts, new_counts - old_counts)
        )
        return {
            "download_id": current["download_id"],
            "previous_download_id": previous["download_id"],
            "path": current["path"],
            "unchanged": (old_counts & new_counts).total(),
            "repriced": (removed_keys & added_keys).total(),
            "added": (added_keys - removed_keys).total(),
            "withdrawn": (removed_keys - added_keys).total(),
        }

    expected = [
        diff_versions(*pair)
        for history in group_valid_downloads(downloads)
        for pair in pairwise(history)
    ]
    assert_same_rows(sources.source_version_changes(spark, data_dir), expected)
