"""Test that published tables and the sales store stay correct after new batches, config changes and interruptions."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from tests.support import (
    CONFIG,
    BASE_TIMESTAMP,
    column,
    make_df,
    get_executed_plan,
    records,
)
from tidyledger.plans.dashboard import build_monthly_report
from tidyledger.queries.common import get_zone_keeper

INITIAL_RECORDS = [
    *records(
        {"month": "2013-05", "town": "NEWTOWN"},
        {"month": "2014-02"},
        {"month": "2015-08"},
        {},
    ),
    *records(
        {"month": "2011-01"},
        {"month": "soon"},
        {"month": " 2011-03"},
        source_file="early.csv",
    ),
]


def make_daily_records(day, *overrides):
    return [
        row | {"published_at": BASE_TIMESTAMP + timedelta(day)}
        for row in records(*overrides, source_file=f"day {day}.csv")
    ]


@pytest.fixture
def keeper(spark, tmp_path):
    keeper = get_zone_keeper(spark, str(tmp_path))
    keeper.add(make_df(spark, INITIAL_RECORDS, "resale_records"))
    keeper.refresh(CONFIG)
    return keeper


def test_dashboard_sql_prunes_partitions_outside_date_range(spark, keeper, tmp_path):
    for path in tmp_path.glob("processed/*/resale_year=201[34]/*/*.parquet"):
        path.write_bytes(b"unreadable on purpose")
    report = build_monthly_report(keeper.catalog, date(2015, 7, 1), date(2016, 6, 1))
    assert "PartitionFilters: [isnotnull(resale_year" in get_executed_plan(report)
    assert column(report, "resale_month", by="resale_year") == [8, 1]
    assert "resale_identifier" not in keeper.catalog.table("hashed").columns
