"""Large-input plans return the same results as the default plans while minimizing shuffled rows and bytes."""

import csv
import gzip

import pyarrow.parquet as pq
import pytest
from tests.support import (
    CONFIG,
    assert_same_rows,
    column,
    make_df,
    month,
    get_executed_plan,
    records,
    make_transactions,
)
from tidyledger.analytics import linkage
from tidyledger.analytics.comparables import value_by_comparables
from tidyledger.analytics.sales import get_valid_sales
from tidyledger.functions.identifiers import packed_hash
from tidyledger.operators import lookup, sizing
from tidyledger.operators.sieve import sparse_lookup
from tidyledger.plans import stages
from tidyledger.plans.identity import disclosure_risk
from tidyledger.plans.release import try_release
from tidyledger.plans.zones import Zones
from tidyledger.queries.common import get_zone_catalog, get_zone_keeper
from tidyledger.sinks.partitions import materialize_by_month

# Synthetic sales. The last few are intentionally resubmitted or malformed.
SALES = records(
    *(
        {"block": str(block), "month": f"{2011 + block % 3}-05"}
        for block in range(1500)
    ),
    {"block": "1", "month": "2012-05", "resale_price": "460000"},
    {"remaining_lease": ""},
    {"remaining_lease": None},
    {"street_name": "MILL\tLANE\n", "flat_model": None},
    {"month": None, "block": "\n"},
)
NEW_SALES = records(
    *({"block": f"{block}A", "month": "2013-05"} for block in range(150)),
    source_file="new.csv",
)


@pytest.fixture(autouse=True)
def large(set_limit):
    """Treat every input as large and lower the broadcast threshold so that 100 keys exceed it."""
    set_limit(sizing.SMALL_INPUT_BYTES, -1)
    set_limit(sizing.BROADCAST_BYTES, 2000)


def spy_on_row_counts(monkeypatch, module, func_name):
    row_counts = [0]
    original = getattr(module, func_name)

    def wrapper(df, *args, **kwargs):
        row_counts.append(df.count())
        return original(df, *args, **kwargs)

    monkeypatch.setattr(module, func_name, wrapper)
    return row_counts


@pytest.fixture
def joined(monkeypatch):
    """Record the input row count of each shuffle join."""
    return spy_on_row_counts(monkeypatch, lookup, "salted_join")


@pytest.fixture
def ranked(monkeypatch):
    """Record the input row count of each deduplication shuffle."""
    return spy_on_row_counts(monkeypatch, stages, "mark_best")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_sparse_lookup_matches_lookup_when_prefilter_is_saturated(spark, how):
    df = spark.range(6000).selectExpr("id", "nullif(id div 2, 7) AS key")
    lookup_df = spark.range(0, 6000, 3).selectExpr(
        "nullif(id, 0) AS key", "-id AS label"
    )
    assert_same_rows(
        sparse_lookup(df, lookup_df, ["key"], how),
        lookup.lookup(df, lookup_df, ["key"], how),
    )


def test_retracting_records_shuffles_only_changed_rows(spark, tmp_path, joined):
    zone_keeper = get_zone_keeper(spark, str(tmp_path))
    zone_keeper.replace_all(
        make_df(
            spark,
            [SALES[0] | {"block": "none"}, *SALES[1:], *NEW_SALES],
            "resale_records",
        )
    )
    zone_keeper.replace_all(make_df(spark, SALES, "resale_records"))
    assert_same_rows(zone_keeper._current().select(*SALES[0]), SALES)
    assert max(joined) < 300


def test_comparables_replicate_only_skewed_streets_before_shuffle(
    spark, set_limit, joined
):
    set_limit(sizing.GROUP_ROWS, 90)
    overrides = [
        {
            "street_name": str(max(n // 30, 1)),
            "month_date": month(n * 7 % 20),
            "floor_area_sqm": 80.0 + n % 11,
        }
        for n in range(360)
    ]
    rows = make_transactions(*overrides)
    valuations = value_by_comparables(
        get_valid_sales(make_df(spark, rows, "flat_transactions"))
    ).collect()
    assert max(joined) <= 60 * 12 and len(valuations) == len(rows)
    for sale in valuations:
        candidates = sorted(
            (
                abs(other["floor_area_sqm"] - sale.floor_area_sqm),
                sale.month_date - other["month_date"],
                other["txn_id"],
            )
            for other in rows
            if other["street_name"] == sale.street_name
            and 0 < (sale.month_date - other["month_date"]).days <= 366
        )
        assert sale.comparable_ids == [txn_id for *_, txn_id in candidates[:5]]


def test_high_cardinality_peer_join_shuffles_only_rare_groups(spark, joined):
    rows = make_transactions(
        *(
            {"town": f"T{n}" if n < 100 else "T", "resale_price": 1e5 + 1e3 * n}
            for n in range(600)
        )
    )
    identified_df = stages.with_identifier(make_df(spark, rows, "flat_transactions"))
    assert (
        column(identified_df, "peer_mean_price", by="txn_id")
        == [1e5 + 1e3 * n for n in range(100)] + [449_500] * 500
    )
    assert max(joined) == 100


def test_rejected_release_reports_exact_counts(spark, tmp_path, ranked):
    df = make_df(spark, NEW_SALES, "resale_records")
    catalog = get_zone_catalog(spark, str(tmp_path))
    result = try_release(
        1,
        df,
        catalog,
        str(tmp_path),
        CONFIG,
        lambda identifier: f"left({identifier}, 3)",
    )
    assert result == {
        "release_id": 1,
        "status": "HASH_COLLISION",
        "distinct_identifiers": 150,
        "distinct_hashes": 15,
    }
    assert max(ranked) == 0 and not list(tmp_path.iterdir())


def test_disclosure_risk_aggregates_each_quasi_identifier_set_separately(spark):
    sales_df = spark.range(100).selectExpr("id % 2 AS town", "id AS block")
    risk_df = disclosure_risk(
        sales_df, {"town": ["town"], "address": ["town", "block"]}
    )
    assert "Expand" not in get_executed_plan(risk_df)
    assert sorted(map(tuple, risk_df.collect())) == [
        ("address", 100, 100, 100, 100, 1.0),
        ("town", 100, 2, 0, 0, 0.0),
    ]


def test_fingerprint_collisions_do_not_fail_hash_check(spark, monkeypatch):
    monkeypatch.setattr(stages, "fingerprint", lambda _: "0")
    identified_df = spark.range(100).selectExpr("string(id) AS resale_identifier")
    assert stages.require_distinct_hashes(identified_df) is identified_df
    with pytest.raises(
        stages.HashCollisionError, match="100 distinct identifiers gave 10 distinct"
    ):
        stages.require_distinct_hashes(
            identified_df, lambda identifier: f"right({identifier}, 1)"
        )


def test_sales_without_candidate_matches_are_pruned_before_clustering(
    spark, monkeypatch
):
    clustered_counts = spy_on_row_counts(monkeypatch, linkage, "aggregate_by_sorting")
    resubmitted = [
        {"block": "1A", "month_date": month(offset)} for offset in (0, 1, 3, 5, 5)
    ]
    rows = make_transactions(
        *resubmitted, *({"block": str(block)} for block in range(500))
    )
    duplicates_df = linkage.near_duplicates(
        get_valid_sales(make_df(spark, rows, "flat_transactions"))
    )
    assert dict(duplicates_df.select("txn_id", "cluster_id").collect()) == {
        1: 1,
        2: 1,
        4: 4,
        5: 4,
    }
    assert max(clustered_counts) < 20


@pytest.mark.parametrize("bytes_per_task", [10**9, 20_000])
def test_materialize_partitions_by_month_and_splits_large_months(
    spark, monkeypatch, bytes_per_task
):
    monkeypatch.setattr(sizing, "_STORED_BYTES_PER_TASK", bytes_per_task)
    month_expr = (
        "add_months(DATE'2012-01-01', int(if(id % 100 < 3, id % 100, 3))) AS month_date"
    )
    df = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "xxhash64(id) AS id", month_expr
    )
    partitioned_df = materialize_by_month(df, "months")[1]
    assert_same_rows(partitioned_df, df)
    partition_ids, months = zip(
        *partitioned_df.selectExpr("spark_partition_id()", "month_date")
        .distinct()
        .collect()
    )
    assert len(set(partition_ids)) == len(partition_ids) and [
        months.count(month(offset)) for offset in range(3)
    ] == [1, 1, 1]
    assert (months.count(month(3)) > 1) == (bytes_per_task == 20_000)


def test_packed_hash_halves_size_without_collisions(spark):
    # Synthetic hashes, most of them intentionally malformed.
    hashes = [
        "ab" * 32,
        "ab",
        "AB",
        "0a",
        "a",
        "",
        "00",
        "zz",
        "7a7a",
        "ab\n",
        "é",
        None,
    ]
    df = make_df(
        spark,
        ({"id": index, "text": text} for index, text in enumerate(hashes)),
        "id int, text string",
    )
    packed = column(
        df.selectExpr("id", f"{packed_hash('text')} AS packed"), "packed", by="id"
    )
    assert (
        len(set(packed)) == len(hashes) and len(packed[0]) == 33 and packed[-1] is None
    )


def test_hash_check_finds_all_identifiers_without_shuffling_them(spark):
    zones = Zones(
        make_df(spark, SALES, "resale_records"), CONFIG, by_month=True
    ).require_distinct_hashes()
    plan = get_executed_plan(zones.identifiers)
    assert (
        "hashpartitioning(block" not in plan
        and "hashpartitioning(resale_identifier" not in plan
    )
    assert_same_rows(
        zones.identifiers, zones.transformed.select("resale_identifier").distinct()
    )
    edge_cases = [
        {"resale_identifier": value}
        for value in ("S0004501T", "S0634501T", "S0644501T", "S999In12É", None)
    ]
    assert_same_rows(
        stages.distinct_identifiers(
            make_df(spark, edge_cases * 2, "resale_identifier string")
        ),
        edge_cases,
    )
