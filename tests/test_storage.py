"""Tests for scratch directories, batch tables and the versioned raw zone."""

from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import BASE_TIMESTAMP, column, make_df, collect_rows
from tidyledger import storage
from tidyledger.session import run_concurrently
from tidyledger.sinks.raw import VersionedRawZone


def entries(spark, values):
    return make_df(
        spark,
        [{"key": key, "value": value} for key, value in values.items()],
        "key string, value int",
    )


def as_dict(df):
    rows = collect_rows(df)
    assert len({row["key"] for row in rows}) == len(rows)
    return {row["key"]: row["value"] for row in rows}


def test_scratch_scope_removes_only_directories_created_within_it(spark):
    outer_dir = Path(storage.create_scratch_dir(spark, "outside"))
    with storage.scratch_scope(spark):
        (scoped_dir,) = run_concurrently(
            spark, [lambda: Path(storage.create_scratch_dir(spark, "inside"))]
        )
        assert scoped_dir.is_dir()
    assert outer_dir.is_dir() and not scoped_dir.exists()
    assert str(outer_dir.parent) == spark.conf.get("spark.checkpoint.dir")


def test_raw_zone_is_append_only_and_orders_late_arriving_downloads(
    spark, tmp_path, at_any_size
):
    downloads = [
        {
            "download_id": -index,
            "path": "a.csv",
            "fetched_at": BASE_TIMESTAMP + timedelta(index),
            "content": content,
        }
        for index, content in enumerate([b"one"] * 9 + [None, b"one", b"", b"one"])
    ]
    raw_zone = VersionedRawZone(spark, str(tmp_path))
    raw_zone.load(make_df(spark, downloads[::2], "source_downloads"))
    assert raw_zone.versions().count() == 1
    raw_zone.load(make_df(spark, downloads, "source_downloads"))
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    raw_zone.load(make_df(spark, downloads, "source_downloads"))
    assert {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")} == mtimes
    assert column(raw_zone.versions(), "fetch_count", by="version") == [10, 1, 1]
    assert column(raw_zone.contents.read(), "content", by="content") == [b"", b"one"]
