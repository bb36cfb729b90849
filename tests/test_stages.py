"""Tests for the cleaning pipeline stages, using handwritten rows."""

import json
import re
from dataclasses import replace
from datetime import date

import pytest

from tests.brute_force import ReferenceRun
from tests.support import (
    CONFIG,
    assert_same_rows,
    column,
    make_df,
    get_executed_plan,
    records,
    collect_rows,
    make_transactions,
)
from tidyledger.config import RunConfig
from tidyledger.plans import coverage, repairs, reports, stages
from tidyledger.plans.zones import Zones
from tidyledger.queries.common import load_zones
from tidyledger.queries.sources import csv_record_scan
from tidyledger.queries.zones import valid_records_with_lease, validation_failures
from tidyledger.schema import FIELDS

DUPLICATE_REASON = "DUPLICATE_LOWER_PRICE"
EDGE_CASES = [
    ({"resale_price": "400000"}, DUPLICATE_REASON),
    (
        {
            "town": "  torvane\xa0",
            "flat_type": "4 bed",
            "street_name": "MILL \t LANE",
            "storey_range": "07 to 09",
        },
        None,
    ),
    ({"floor_area_sqm": "9e1", "lease_commence_date": "1985.0"}, DUPLICATE_REASON),
    ({"flat_model": "ATRIUM"}, None),
    ({"month": "2016-1"}, None),
    ({"remaining_lease": " "}, None),
    ({"town": " "}, None),
    ({"town": "", "block": "12A", "lease_commence_date": "1900"}, None),
    ({"month": "2016/02"}, "INVALID_MONTH_FORMAT"),
    ({"month": " 0001-06"}, "MONTH_OUT_OF_SCOPE"),
    ({"town": "ATRIUM", "flat_type": "9 BED"}, "INVALID_TOWN|INVALID_FLAT_TYPE"),
    (
        {"flat_type": "8 BED", "flat_model": "Loft"},
        "INVALID_FLAT_TYPE|INVALID_FLAT_MODEL",
    ),
    ({"town": None}, "INVALID_TOWN"),
    ({"town": None}, "INVALID_TOWN"),
    ({"storey_range": "7 TO 9"}, "INVALID_STOREY_RANGE"),
    ({"storey_range": "09 TO 07"}, "INVALID_STOREY_ORDER"),
    ({"storey_range": "12-10"}, "INVALID_STOREY_RANGE|INVALID_STOREY_ORDER"),
    ({"block": "１９", "street_name": "　"}, "INVALID_BLOCK|MISSING_STREET_NAME"),
    (
        {"floor_area_sqm": "0", "lease_commence_date": "2027"},
        "INVALID_FLOOR_AREA|INVALID_LEASE_COMMENCE_YEAR",
    ),
    ({"lease_commence_date": str(2**63 - 1)}, "INVALID_LEASE_COMMENCE_YEAR"),
    ({"resale_price": "NaN"}, "INVALID_RESALE_PRICE"),
]
EDGE_CASE_RECORDS = records(*(overrides for overrides, _ in EDGE_CASES))
PRICES_WITH_OUTLIER = [400000.0, 420000.0, 440000.0, 460000.0, 480000.0, 900000.0]


def build_zones(spark, rows, config=CONFIG):
    return Zones(
        stages.build_staging_master(make_df(spark, rows, "resale_records"), config),
        config,
        reused=True,
    )


def test_staging_keeps_unparseable_months_only_from_selected_files(spark):
    selected = records(
        {"month": "2011-12"},
        {"month": "2012-01"},
        {"month": " 2011-12"},
        {"month": None},
    )
    unselected = records(
        {"month": "2017-01"},
        {"month": "bad"},
        {"month": " 2016-01"},
        source_file="b.csv",
    )
    assert_same_rows(
        stages.build_staging_master(
            make_df(spark, selected + unselected, "resale_records"), CONFIG
        ),
        selected[1:],
    )


def test_all_validation_rules_trigger_and_zones_match_reference(spark, at_any_size):
    rows = EDGE_CASE_RECORDS + records(
        dict.fromkeys(FIELDS),
        {"resale_price": "9e9", "block": "1"},
        source_file="b.csv",
    )
    zones = build_zones(spark, rows)
    expected = ReferenceRun(rows, CONFIG)
    reasons = column(
        zones.ledger.where("source_file = 'a.csv'"),
        "failure_reason",
        by="source_row_number",
    )
    assert reasons == [reason for _, reason in EDGE_CASES]
    assert expected.review
    for name, zone_df in zones.outputs.items():
        assert_same_rows(zone_df, getattr(expected, name))


def test_config_propagates_to_stages(spark):
    config = RunConfig("0001-01", "2016-01", 60, 1, 0.0, date(2030, 1, 31))
    zones = build_zones(spark, EDGE_CASE_RECORDS, config)
    expected = ReferenceRun(EDGE_CASE_RECORDS, config)
    assert_same_rows(zones.hashed, expected.hashed)


@pytest.mark.parametrize(
    "change", [{"start_month": "2012/01"}, {"end_month": "2011-12"}]
)
def test_config_rejects_invalid_period(change):
    with pytest.raises(ValueError):
        replace(CONFIG, **change)


def test_full_rows_are_shuffled_once(spark):
    zones = Zones(
        stages.build_staging_master(
            make_df(spark, EDGE_CASE_RECORDS, "resale_records"), CONFIG
        ),
        CONFIG,
    )
    assert get_executed_plan(zones.ledger).count("Window ") == 1
    assert "SortMergeJoin" not in get_executed_plan(zones.ledger) + get_executed_plan(
        zones.hashed
    )


def test_codegen_methods_stay_below_jit_size_limit(spark, data_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    load_zones(session, data_dir).ledger.explain("codegen")
    for query in (csv_record_scan, validation_failures, valid_records_with_lease):
        query(session, data_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_deduplication_does_not_require_lineage_columns(spark):
    rows = make_transactions(
        {"resale_price": 400000.0},
        {"resale_price": 450000.0},
        {"resale_price": 450000.0},
    )
    deduplicated_df, rejected_df = stages.deduplicate(
        make_df(spark, rows, "flat_transactions")
    )
    assert_same_rows(deduplicated_df, rows[1:2])
    assert_same_rows(
        rejected_df, [row | {"failure_reason": DUPLICATE_REASON} for row in rows[::2]]
    )


def test_only_prices_strictly_outside_the_bounds_are_flagged(spark):
    groups = {
        "A": PRICES_WITH_OUTLIER,
        "B": [*PRICES_WITH_OUTLIER[:5], 550000.0001],
        "C": [5.0] * 5 + [6.0],
        None: PRICES_WITH_OUTLIER,
    }
    rows = make_transactions(
        *(
            {"town": town, "resale_price": price}
            for town, prices in groups.items()
            for price in prices
        )
    )
    flagged_df = stages.flag_prices(
        make_df(spark, rows, "flat_transactions"), CONFIG
    ).where("is_anomalous_price")
    assert column(flagged_df, "txn_id", by="txn_id") == [6, 18]


def test_identifiers_use_calendar_month_and_ignore_invalid_prices(spark, monkeypatch):
    rows = make_transactions(
        {"resale_price": 400000.0},
        {"resale_price": 513578.0, "month_date": date(2016, 1, 31), "block": "12A"},
        {"resale_price": float("nan"), "block": "X"},
        {"block": None},
        {"town": None},
    )
    identified_df = stages.require_distinct_hashes(
        stages.with_identifier(make_df(spark, rows, "flat_transactions"))
    )
    assert column(identified_df, "resale_identifier", by="txn_id") == [
        "S0194501T",
        "S0124501T",
        "S0004501T",
        None,
        None,
    ]
    monkeypatch.setattr(stages, "identifier_hash", lambda _: "'same'")
    with pytest.raises(stages.HashCollisionError):
        stages.require_distinct_hashes(identified_df)


def test_audit_sample_depends_on_seed_not_row_order(spark):
    rows = records(*[{}] * 200)
    zones = build_zones(spark, rows)
    sample = collect_rows(reports.audit_sample(zones))
    assert_same_rows(reports.audit_sample(build_zones(spark, rows[::-1])), sample)
    assert any(
        row not in sample for row in collect_rows(reports.audit_sample(zones, seed=1))
    )


def test_only_unambiguous_errors_are_repaired(spark):
    repairable = [
        ("month", ["2016/01", "201601", "1-2016", "2016-01-15"], "2016-01"),
        ("town", ["torvan"], "TORVANE"),
        ("storey_range", ["7 to 9", "07-09", "07TO09"], "07 TO 09"),
        ("floor_area_sqm", ["90,5", "90.5 sqm"], 90.5),
        ("lease_commence_date", ["1985-01-01"], 1985),
        ("resale_price", ["1,450,000", "$1450000"], 1450000.0),
    ]
    unrepairable = [
        {"month": "2016-13"},
        {"month": "2001/01"},
        {"flat_type": "5 BED"},
        {"storey_range": "09-07"},
    ]
    unrepairable += [
        {"resale_price": "45,00"},
        {"floor_area_sqm": "1,000"},
        {"town": "TORVANES", "block": None},
    ]
    rows = records(
        *({name: text} for name, texts, _ in repairable for text in texts),
        *unrepairable,
        {},
    )
    repaired = collect_rows(
        repairs.repair_invalid_rows(
            make_df(spark, rows, "resale_records"), CONFIG
        ).orderBy("source_row_number")
    )
    expected = [(name, value) for name, texts, value in repairable for _ in texts]
    for row, (name, value) in zip(repaired, expected, strict=True):
        assert (f"{row['month_date']:%Y-%m}" if name == "month" else row[name]) == value


def test_triage_distinguishes_decimal_point_errors_from_other_outliers(spark):
    prices = [
        4_500_000,
        4_400,
        1_350_000,
        150_000,
        600_000,
        *range(400_000, 500_000, 4_000),
    ]
    zones = build_zones(
        spark,
        records(
            *({"block": str(price), "resale_price": str(price)} for price in prices)
        ),
    )
    triaged = collect_rows(repairs.triage_prices(zones.sales, zones.price_bounds))
    assert column(triaged, "finding", by="source_row_number") == [
        *["DECIMAL_SLIP"] * 2,
        *["FAR_OUT"] * 2,
        "NEAR_BOUND",
    ]
    assert column(triaged, "suggested_price", by="source_row_number") == [
        450_000,
        440_000,
        None,
        None,
        None,
    ]


def test_coverage_flags_missing_low_and_high_volume_months(spark):
    volumes = [4, 0, 4, 2, 4, 8, 4]
    rows = records(
        *(
            {"month": f"2016-{month}"}
            for month, row_count in enumerate(volumes, 1)
            for _ in range(row_count)
        )
    )
    config = replace(CONFIG, start_month="2016-01", end_month="2016-07")
    verdicts = column(
        coverage.monthly_coverage(make_df(spark, rows, "resale_records"), config),
        "verdict",
        "month_date",
    )
    assert verdicts == ["USUAL", "MISSING", "USUAL", "LOW", "USUAL", "HIGH", "USUAL"]
