"""Tests for record linkage, valuation and models on synthetic transactions."""

import math
import random
from datetime import date
from statistics import median

import pytest

from tests.brute_force import find_clusters, group_rows
from tests.support import (
    append_to_table,
    assert_same_rows,
    column,
    make_df,
    month,
    read_rows,
    collect_rows,
    make_transactions,
)
from tidyledger.analytics import (
    anomalies,
    linkage,
    market,
    repeat_sales,
    towns,
    valuation,
)
from tidyledger.analytics.comparables import value_by_comparables
from tidyledger.analytics.flats import link_flats, register_flats
from tidyledger.analytics.imputation import impute_flat_models
from tidyledger.analytics.sales import get_valid_sales
from tidyledger.analytics.segments import segment_buildings
from tidyledger.queries.transactions import flat_resale_linkage


@pytest.fixture
def sales_of(spark):
    return lambda *overrides: get_valid_sales(
        make_df(spark, make_transactions(*overrides), "flat_transactions")
    )


def test_filters_out_invalid_sales(sales_of):
    invalid_values = (None, 0.0, math.nan, math.inf)
    invalid_overrides = [
        {name: value}
        for name in ("resale_price", "floor_area_sqm")
        for value in invalid_values
    ]
    sales = sales_of(
        {"town": ""},
        {"town": None},
        {"flat_type": None},
        {"month_date": None},
        *invalid_overrides,
    )
    assert column(sales, "txn_id", by="txn_id") == [1]


def test_comparables_match_brute_force_with_skewed_street_and_near_equal_areas(
    sales_of,
):
    rng = random.Random(4)

    def make_random_sale():
        area = rng.choice([90, 90, rng.randrange(70, 110)]) + rng.choice(
            [0, 0, rng.random() / 1e5]
        )
        return {
            "street_name": rng.choice(["A"] * 8 + ["B", None]),
            "month_date": month(rng.randrange(16)).replace(day=rng.choice([1, 28])),
            "floor_area_sqm": area,
            "resale_price": rng.uniform(1e5, 1e6),
        }

    sales = sales_of(*(make_random_sale() for _ in range(500)))
    rows, expected = collect_rows(sales), []
    for row in rows:
        area = row["floor_area_sqm"]
        comparables = sorted(
            (
                round(abs(candidate["floor_area_sqm"] - area), 6),
                age_months,
                candidate["txn_id"],
                candidate["price_per_sqm"],
            )
            for candidate in rows
            if row["street_name"] and candidate["street_name"] == row["street_name"]
            if 1 <= (age_months := row["sale_month"] - candidate["sale_month"]) <= 12
        )[:5]
        estimate = (
            area * median(entry[3] for entry in comparables) if comparables else None
        )
        valuation_fields = {
            "estimated_price": estimate,
            "price_ratio": estimate and row["resale_price"] / estimate,
        }
        expected.append(
            row
            | valuation_fields
            | {"comparable_ids": [entry[2] for entry in comparables]}
        )
    assert_same_rows(value_by_comparables(sales), expected)


def test_near_duplicates_cluster_transitively_and_respect_exact_thresholds(sales_of):
    rng = random.Random(5)
    prices = [rng.randrange(9000, 14000) * 10.0 for _ in range(300)]
    dense_rows = [
        {"month_date": month(rng.randrange(12)), "resale_price": price}
        for price in prices
    ]
    chained_rows = [
        {"block": "2", "month_date": month(step), "resale_price": 1e5 * 1.009**step}
        for step in range(60)
    ]
    boundary_rows = [
        {"block": "3", "resale_price": price} for price in (99000.0, 100000.0, 101011.0)
    ]
    sales = sales_of(
        *dense_rows, *chained_rows, *boundary_rows, {"block": None}, {"block": None}
    )

    def is_near_duplicate(a, b):
        low, high = sorted([a["resale_price"], b["resale_price"]])
        same_flat = a["block"] and a["block"] == b["block"]
        return (
            same_flat
            and abs(a["sale_month"] - b["sale_month"]) <= 1
            and 100 * (high - low) <= high
        )

    def get_member_ids(clusters):
        return sorted(
            sorted(row["txn_id"] for row in cluster)
            for cluster in clusters
            if len(cluster) > 1
        )

    actual_clusters = group_rows(
        collect_rows(linkage.near_duplicates(sales)), "cluster_id"
    ).values()
    assert get_member_ids(actual_clusters) == get_member_ids(
        find_clusters(collect_rows(sales), is_near_duplicate)
    )


def test_flat_key_is_stable_across_misspellings_storey_ranges_and_duplicate_filings(
    spark,
):
    cases = [
        ({"month_date": month(0)}, 1, "RESOLD"),
        ({"month_date": month(1), "resale_price": 451000.0}, 1, "RESOLD"),
        ({"month_date": month(20), "street_name": "mil lane"}, 1, "RESOLD"),
        (
            {
                "month_date": month(40),
                "storey_range": "06 TO 10",
                "floor_area_sqm": 90.2,
            },
            1,
            "RESOLD",
        ),
        ({"month_date": month(50), "storey_range": "10 TO 12"}, 5, "SOLD_ONCE"),
        ({"month_date": month(0), "street_name": "HARBOUR WAY"}, 6, "AMBIGUOUS"),
        (
            {
                "month_date": month(0),
                "street_name": "HARBOUR WAY",
                "resale_price": 600000.0,
            },
            7,
            "AMBIGUOUS",
        ),
        ({"storey_range": "GROUND"}, 8, "UNLINKABLE"),
        ({"street_name": None}, 9, "UNLINKABLE"),
    ]
    linked = collect_rows(
        link_flats(
            make_df(
                spark,
                make_transactions(*(row for row, _, _ in cases)),
                "flat_transactions",
            )
        )
    )
    assert column(linked, "flat_key", by="txn_id") == [key for _, key, _ in cases]
    assert column(linked, "evidence", by="txn_id") == [
        evidence for _, _, evidence in cases
    ]
    assert column(linked, "sale_id", by="txn_id")[:4] == [1, 1, 3, 4]


def test_incremental_load_preserves_existing_flat_keys(spark, data_dir, tmp_path):
    rows = sorted(
        read_rows(data_dir, "flat_transactions"), key=lambda row: row["txn_id"]
    )
    keys_by_run = []
    for batch in (rows[: len(rows) * 4 // 5], rows[len(rows) * 4 // 5 :]):
        append_to_table(tmp_path, "flat_transactions", batch)
        linked = flat_resale_linkage(spark, str(tmp_path), str(tmp_path / "out"))
        keys_by_run.append(
            {(row["txn_id"], row["flat_key"]) for row in collect_rows(linked)}
        )
    assert keys_by_run[0] < keys_by_run[1] and len(keys_by_run[1]) == len(rows)


def test_repeat_sales_index_excludes_disconnected_months(sales_of):
    history = [
        ("1", 0, 100.0),
        ("1", 2, 120.0),
        ("2", 1, 55.0),
        ("2", 2, 60.0),
        ("3", 5, 1.0),
        ("3", 6, 9.0),
    ]
    rows = [
        {"block": block, "month_date": month(offset), "resale_price": price}
        for block, offset, price in history
    ]
    index_df = repeat_sales.price_index(repeat_sales.build_sale_pairs(sales_of(*rows)))
    assert column(index_df, "price_index", by="month_date") == pytest.approx(
        [100, 110, 120]
    )
    assert repeat_sales.price_index(
        repeat_sales.build_sale_pairs(sales_of({}))
    ).isEmpty()


def test_regression_skips_towns_with_collinear_features(sales_of):
    rng = random.Random(6)

    def make_random_sale(town, **overrides):
        area = rng.uniform(50, 150)
        floor = rng.randrange(10, 30)
        date_fields = {
            "month_date": month(rng.randrange(60)),
            "lease_commence_date": rng.randrange(1960, 2000),
        }
        flat_fields = {
            "town": town,
            "floor_area_sqm": area,
            "storey_range": f"{floor} TO {floor}",
        }
        return (
            flat_fields | date_fields | {"resale_price": 1000 * area**0.5} | overrides
        )

    rows = [make_random_sale("FREE") for _ in range(30)] + [
        make_random_sale("FEW") for _ in range(29)
    ]
    rows += [make_random_sale("ONE SIZE", floor_area_sqm=77.7) for _ in range(40)]
    rows += [
        make_random_sale(
            "AGE IS TIME", month_date=month(12 * (step % 5)), lease_commence_date=1980
        )
        for step in range(40)
    ]
    (fit,) = collect_rows(towns.fit_price_coefficients(sales_of(*rows)))
    assert (fit["town"], fit["b_log_area"], fit["rmse"]) == (
        "FREE",
        pytest.approx(0.5),
        pytest.approx(0, abs=1e-7),
    )


def test_approx_quantiles_are_exact_for_tiny_and_constant_groups(sales_of):
    sales = sales_of(
        *[{}] * 99,
        {"resale_price": 9e9},
        {"town": "", "resale_price": 90.0},
        {"town": None},
    )
    assert column(
        anomalies.flag_by_approx_quartiles(sales).where("is_anomalous_price"),
        "txn_id",
        "txn_id",
    ) == [100]
    bands = (
        market.percentile_bands(sales)
        .where("year IS NULL")
        .select("town", "sale_count", "p05", "p95")
        .collect()
    )
    assert set(map(tuple, bands)) == {
        (None, 101, 5000, 5000),
        ("TORVANE", 100, 5000, 5000),
        ("", 1, 1, 1),
    }


def test_forecast_extrapolates_trend_and_ignores_outliers_and_future_sales(sales_of):
    history = [
        {"month_date": month(step), "resale_price": 9000 * 1.004**step}
        for step in range(60)
    ]
    history[40]["resale_price"] = 1e12
    short_history = [row | {"town": "NEW"} for row in history[25:]]
    forecast = towns.forecast_unit_prices(
        sales_of(*history, *short_history, {"month_date": month(60)}), 2017
    )
    expected = [100 * 1.004**step for step in range(60, 72)]
    assert column(forecast, "forecast_price_per_sqm", by="month_date") == pytest.approx(
        expected, rel=0.01
    )


def test_expected_price_has_no_target_leakage(sales_of):
    other_sales = [{"resale_price": 400000.0 + 1000 * step} for step in range(20)]
    typical, outlier = (
        valuation.flag_price_outliers(sales_of({"resale_price": price}, *other_sales))
        .where("txn_id = 1")
        .first()
        for price in (410000.0, 9e9)
    )
    assert outlier.expected_price == pytest.approx(typical.expected_price)
    assert outlier.needs_review and not typical.needs_review
    pair_df = valuation.flag_price_outliers(
        sales_of({"resale_price": 100.0}, {"resale_price": 200.0})
    )
    assert column(pair_df, "expected_price", by="txn_id") == pytest.approx([200, 100])


def test_saved_price_model_handles_null_and_unseen_features(sales_of, tmp_path):
    null_features = dict.fromkeys(
        ["street_name", "block", "storey_range", "flat_model", "lease_commence_date"]
    )
    holdout_sale = null_features | {
        "town": "NEW",
        "month_date": month(70),
        "resale_price": 1.0,
    }
    sales = sales_of({}, {"resale_price": 460000.0}, holdout_sale)
    (prediction,) = collect_rows(
        valuation.value_later_sales(sales, 2017, str(tmp_path))
    )
    assert prediction["predicted_price"] == pytest.approx(455000, rel=0.01)


def test_price_model_is_robust_to_outliers(sales_of, tmp_path):
    trend_rows = [
        {"month_date": month(step // 5), "resale_price": 400000 * 1.005 ** (step // 5)}
        for step in range(330)
    ]
    outliers = [
        {"month_date": date(1, 1, 1)},
        {"floor_area_sqm": 1e9},
        {"resale_price": 1e30},
    ]
    for prediction in collect_rows(
        valuation.value_later_sales(
            sales_of(*trend_rows, *outliers), 2017, str(tmp_path)
        )
    ):
        assert prediction["predicted_price"] == pytest.approx(
            prediction["resale_price"], rel=0.02
        )


def test_imputation_falls_back_to_coarser_groups(spark):
    training_rows = make_transactions(
        {"flat_model": "loft"}, {"block": "2"}, {"block": "2", "flat_model": "ATRIUM"}
    )
    rows_to_impute = make_transactions(
        {},
        {"block": "9", "flat_model": "Loft"},
        dict.fromkeys(["town", "flat_type", "flat_model"]),
    )
    imputed_df = impute_flat_models(
        *(
            make_df(spark, rows, "flat_transactions")
            for rows in (training_rows, rows_to_impute)
        )
    )
    assert column(imputed_df, "predicted_model", by="txn_id") == [
        "LOFT",
        "ATRIUM",
        "ATRIUM",
    ]


def test_models_handle_insufficient_data(sales_of, tmp_path):
    single_sale = sales_of({})
    assert valuation.flag_price_outliers(single_sale).isEmpty()
    assert valuation.value_later_sales(single_sale, 2000, str(tmp_path)).isEmpty()
    assert impute_flat_models(single_sale.limit(0), single_sale).isEmpty()
    assert segment_buildings(single_sale).isEmpty()
    assert column(segment_buildings(sales_of({}, {}, {})), "segment", by="block") == [0]
