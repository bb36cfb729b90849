"""Test iterative, approximate and ML transaction queries against brute-force results or held-out rows."""

import math
import re
from collections import Counter
from datetime import date
from itertools import count
from statistics import median

import numpy as np
import pytest

from tests.brute_force import (
    bounds,
    find_clusters,
    edit_distance,
    group_rows,
    is_out_of_bounds,
)
from tests.support import assert_same_rows, select_columns, read_rows, collect_rows
from tidyledger.analytics.sales import BUILDING_KEYS, FLAT_PROFILE_KEYS
from tidyledger.queries import market, models, transactions
from tidyledger.schema import YEARLY_PEER_KEYS


@pytest.fixture(scope="module")
def table(data_dir):
    return read_rows(data_dir, "flat_transactions")


@pytest.fixture(scope="module")
def sales(table):
    return [
        row
        | {
            "price_per_sqm": row["resale_price"] / row["floor_area_sqm"],
            "year": row["month_date"].year,
        }
        | {"sale_month": row["month_date"].year * 12 + row["month_date"].month - 1}
        | {"month_date": row["month_date"].replace(day=1)}
        for row in table
        if None not in (row["month_date"], row["town"], row["flat_type"])
        and all(
            0 < (row[name] or 0) < math.inf
            for name in ("resale_price", "floor_area_sqm")
        )
    ]


def sorted_unit_prices(rows):
    return sorted(row["price_per_sqm"] for row in rows)


def median_unit_prices(rows, *group_keys):
    return {
        key: median(sorted_unit_prices(group))
        for key, group in group_rows(rows, *group_keys).items()
    }


def median_relative_error(pairs):
    return median(abs(left / right - 1) for left, right in pairs)


def is_within_rank_tolerance(estimate, sorted_values, quantile):
    last_index = len(sorted_values) - 1
    return (
        sorted_values[math.floor(last_index * (quantile - 0.01))]
        <= estimate
        <= sorted_values[math.ceil(last_index * (quantile + 0.01))]
    )


def test_iterated_outlier_trimming(spark, data_dir, sales):
    removal_rounds = {}
    for remaining in group_rows(sales, *YEARLY_PEER_KEYS).values():
        for iteration in count(1):
            iqr_bounds = bounds(sorted_unit_prices(remaining))
            outliers = {
                row["txn_id"]: iteration
                for row in remaining
                if is_out_of_bounds(row["price_per_sqm"], *iqr_bounds)
            }
            if not outliers:
                break
            removal_rounds |= outliers
            remaining = [row for row in remaining if row["txn_id"] not in outliers]
    expected = select_columns(sales, "txn_id", *YEARLY_PEER_KEYS, "price_per_sqm")
    expected = [
        row | {"removed_in_round": removal_rounds.get(row["txn_id"])}
        for row in expected
    ]
    assert_same_rows(transactions.iterated_outlier_trimming(spark, data_dir), expected)


def test_near_duplicate_clusters(spark, data_dir, sales):
    def is_near_duplicate(a, b):
        low, high = sorted([a["resale_price"], b["resale_price"]])
        return (
            abs(a["sale_month"] - b["sale_month"]) <= 1 and 100 * (high - low) <= high
        )

    expected = [
        {
            "txn_id": row["txn_id"],
            "cluster_id": min(member["txn_id"] for member in cluster),
            "cluster_size": len(cluster),
            "is_kept": row
            is min(
                cluster, key=lambda member: (-member["resale_price"], member["txn_id"])
            ),
        }
        for profile, rows in group_rows(sales, *FLAT_PROFILE_KEYS).items()
        for cluster in find_clusters(rows, is_near_duplicate)
        for row in cluster
        if None not in profile and len(cluster) > 1
    ]
    assert_same_rows(transactions.near_duplicate_clusters(spark, data_dir), expected)


def test_street_spelling_clusters(spark, data_dir, table):
    def is_spelling_variant(a, b):
        return edit_distance(a, b, 1) == 1 and re.findall("[0-9]", a) == re.findall(
            "[0-9]", b
        )

    expected = []
    for (town,), rows in group_rows(
        [row for row in table if row["town"] and row["street_name"]], "town"
    ).items():
        counts = Counter(row["street_name"] for row in rows)
        for cluster in find_clusters(counts, is_spelling_variant):
            cluster_fields = {
                "canonical_name": max(sorted(cluster), key=counts.get),
                "cluster_size": len(cluster),
            }
            expected += [
                {"town": town, "street_name": name, "row_count": counts[name]}
                | cluster_fields
                for name in cluster
            ]
    assert_same_rows(transactions.street_spelling_clusters(spark, data_dir), expected)


def test_flat_resale_linkage(spark, data_dir, table):
    def normalize_row(row):
        return row | {
            name: row[name] and " ".join(row[name].upper().split())
            for name in ("town", "flat_type")
        }

    source_by_id = {row["txn_id"]: normalize_row(row) for row in table}
    linked = [
        source_by_id[row["txn_id"]] | row
        for row in collect_rows(transactions.flat_resale_linkage(spark, data_dir))
    ]
    assert sorted(row["txn_id"] for row in linked) == sorted(source_by_id)
    flats = group_rows(linked, "flat_key")
    for (key,), flat_rows in flats.items():
        unique_sales = [row for row in flat_rows if row["txn_id"] == row["sale_id"]]
        assert key == min(row["txn_id"] for row in flat_rows)
        assert (
            len(
                group_rows(flat_rows, "town", "canonical_street", "flat_type", "floors")
            )
            == 1
        )
        assert (
            {row["flat_sales"] for row in flat_rows}
            == {len(unique_sales)}
            == {len(group_rows(unique_sales, "month_date"))}
        )
    for reconciled_column in ("street_name", "storey_range"):
        assert any(
            len(group_rows(flat_rows, reconciled_column)) > 1
            for flat_rows in flats.values()
        )


def test_repeat_sales_index(spark, data_dir):
    pairs = collect_rows(market.repeat_sale_pairs(spark, data_dir))
    edges = {
        frozenset([pair["previous_month_date"], pair["month_date"]]) for pair in pairs
    }
    months = sorted(
        min(
            find_clusters(set().union(*edges), lambda a, b: frozenset([a, b]) in edges),
            key=min,
        )
    )
    pairs = [pair for pair in pairs if pair["month_date"] in months]
    design_matrix = np.array(
        [
            [(m == p["month_date"]) - (m == p["previous_month_date"]) for m in months]
            for p in pairs
        ]
    )
    log_levels = [
        0,
        *np.linalg.lstsq(
            design_matrix[:, 1:], np.log([pair["price_ratio"] for pair in pairs])
        )[0],
    ]
    expected = [
        {
            "month_date": month,
            "pair_count": int(pair_count),
            "price_index": 100 * math.exp(log_level),
        }
        for month, pair_count, log_level in zip(
            months, abs(design_matrix).sum(axis=0), log_levels
        )
    ]
    assert_same_rows(market.repeat_sales_index(spark, data_dir), expected)


def test_approx_price_percentiles(spark, data_dir, sales):
    cube_levels = [{}, {"year": None}, {"town": None}, {"year": None, "town": None}]
    groups = group_rows(
        (row | level for row in sales for level in cube_levels), "year", "town"
    )
    result = collect_rows(market.approx_price_percentiles(spark, data_dir))
    assert len(result) == len(groups)
    for row in result:
        sorted_prices = sorted_unit_prices(groups[row["year"], row["town"]])
        assert row["sale_count"] == len(sorted_prices)
        assert all(
            is_within_rank_tolerance(
                row[f"p{percent:02}"], sorted_prices, percent / 100
            )
            for percent in (5, 25, 50, 75, 95)
        )


def test_approx_price_review(spark, data_dir, sales):
    result = collect_rows(transactions.approx_price_review(spark, data_dir))
    common_columns = ["txn_id", *YEARLY_PEER_KEYS, "price_per_sqm"]
    assert_same_rows(
        select_columns(result, *common_columns), select_columns(sales, *common_columns)
    )
    for peers in group_rows(result, *YEARLY_PEER_KEYS).values():
        ((q1, q3),) = group_rows(peers, "q1", "q3")
        assert is_within_rank_tolerance(
            q1, sorted_unit_prices(peers), 0.25
        ) and is_within_rank_tolerance(q3, sorted_unit_prices(peers), 0.75)
        margin = 1.5 * (q3 - q1)
        assert all(
            row["is_anomalous_price"]
            == is_out_of_bounds(row["price_per_sqm"], q1 - margin, q3 + margin)
            for row in peers
        )


def test_town_price_coefficients(spark, data_dir, sales):
    def build_regression_row(row):
        storeys = re.fullmatch("([0-9]{2}) TO ([0-9]{2})", row["storey_range"] or "")
        if not (
            storeys
            and storeys[1] <= storeys[2]
            and 1900 <= (row["lease_commence_date"] or 0) <= row["year"]
        ):
            return None
        storey = (int(storeys[1]) + int(storeys[2])) / 2
        age = row["year"] - row["lease_commence_date"]
        time = row["sale_month"] / 12 - 2012
        return [
            1,
            math.log(row["floor_area_sqm"]),
            storey,
            age,
            time,
            math.log(row["resale_price"]),
        ]

    expected = []
    for (town,), rows in group_rows(
        filter(build_regression_row, sales), "town"
    ).items():
        data = np.array([build_regression_row(row) for row in rows])
        solution, rss, rank, _ = np.linalg.lstsq(data[:, :5], data[:, 5], rcond=1e-10)
        if len(rows) >= 30 and rank == 5:
            coefficients = dict(
                zip(
                    ["intercept", "b_log_area", "b_storey", "b_age", "b_time"],
                    solution.tolist(),
                )
            )
            expected.append(
                {
                    "town": town,
                    "sale_count": len(rows),
                    "rmse": math.sqrt(rss[0] / len(rows)),
                }
                | coefficients
            )
    assert_same_rows(
        models.town_price_coefficients(spark, data_dir), expected, tolerance=1e-7
    )


def test_price_model_beats_town_medians_on_holdout_sales(spark, data_dir, sales):
    train_rows = [row for row in sales if row["year"] < 2017]
    holdout_rows = [row for row in sales if row["year"] >= 2017]
    result = collect_rows(models.price_model(spark, data_dir))
    assert_same_rows(
        select_columns(result, "txn_id", "resale_price"),
        select_columns(holdout_rows, "txn_id", "resale_price"),
    )
    assert all(0 < row["predicted_price"] < math.inf for row in result)
    town_medians = median_unit_prices(train_rows, "town")
    overall_median = median(sorted_unit_prices(train_rows))
    baseline = median_relative_error(
        (town_medians.get((row["town"],), overall_median), row["price_per_sqm"])
        for row in holdout_rows
    )
    assert (
        median_relative_error(
            (row["predicted_price"], row["resale_price"]) for row in result
        )
        <= 0.5 * baseline
    )


def test_model_based_price_review_beats_yearly_town_medians(spark, data_dir, sales):
    result = collect_rows(models.model_based_price_review(spark, data_dir))
    assert_same_rows(
        select_columns(result, "txn_id", "resale_price"),
        select_columns(sales, "txn_id", "resale_price"),
    )
    iqr_bounds = bounds([row["price_ratio"] for row in result])
    for row in result:
        assert row["price_ratio"] == row["resale_price"] / row["expected_price"] > 0
        assert row["needs_review"] == is_out_of_bounds(row["price_ratio"], *iqr_bounds)
    medians = median_unit_prices(sales, "year", "town")
    baseline = median_relative_error(
        (row["price_per_sqm"], medians[row["year"], row["town"]]) for row in sales
    )
    assert (
        median_relative_error((row["price_ratio"], 1) for row in result)
        <= 0.7 * baseline
    )


def test_town_price_forecast_beats_the_recent_median(spark, data_dir, sales):
    series = median_unit_prices(sales, "town", "month_date")
    history = {
        town: [
            series[key]
            for key in sorted(series)
            if key[0] == town and key[1].year < 2017
        ]
        for (town,) in group_rows(sales, "town")
    }
    result = collect_rows(models.town_price_forecast(spark, data_dir))
    expected = [
        {
            "town": town,
            "month_date": date(2017, month, 1),
            "history_months": len(values),
        }
        for town, values in history.items()
        for month in range(1, 13)
        if len(values) >= 36
    ]
    assert_same_rows(
        select_columns(result, "town", "month_date", "history_months"), expected
    )
    eval_pairs = [
        (row, series[key])
        for row in result
        if (key := (row["town"], row["month_date"])) in series
    ]
    baseline = median_relative_error(
        (median(history[row["town"]][-24:]), actual) for row, actual in eval_pairs
    )
    assert (
        median_relative_error(
            (row["forecast_price_per_sqm"], actual) for row, actual in eval_pairs
        )
        <= 0.9 * baseline
    )


def test_flat_model_imputation_beats_mode_per_flat_type(spark, data_dir, table):
    labelled = [
        row | {"actual_model": row["flat_model"] and row["flat_model"].upper()}
        for row in table
    ]
    target_rows = [
        row
        for row in labelled
        if row["flat_model"] is None or (row["month_date"] or date.max).year >= 2017
    ]
    result = collect_rows(models.flat_model_imputation(spark, data_dir))
    assert_same_rows(
        select_columns(result, "txn_id", "actual_model"),
        select_columns(target_rows, "txn_id", "actual_model"),
    )
    assert {row["predicted_model"] for row in result} <= {
        row["actual_model"] for row in labelled
    } - {None}
    eval_rows = [row for row in target_rows if row["actual_model"] is not None]
    by_type = group_rows(eval_rows, "flat_type").values()
    baseline_correct = sum(
        max(map(len, group_rows(rows, "actual_model").values())) for rows in by_type
    )
    model_correct = sum(row["predicted_model"] == row["actual_model"] for row in result)
    assert model_correct - baseline_correct >= 0.5 * len(eval_rows)


def test_block_market_segments(spark, data_dir, sales):
    eligible_sales = [
        row for row in sales if 1900 <= (row["lease_commence_date"] or 0) <= row["year"]
    ]
    median_columns = {
        "median_price_per_sqm": "price_per_sqm",
        "median_area": "floor_area_sqm",
        "median_lease_year": "lease_commence_date",
    }
    expected = [
        dict(zip(BUILDING_KEYS, building), sale_count=len(rows))
        | {
            name: float(median(row[source] for row in rows))
            for name, source in median_columns.items()
        }
        for building, rows in group_rows(eligible_sales, *BUILDING_KEYS).items()
        if None not in building and len(rows) >= 3
    ]
    result = collect_rows(models.block_market_segments(spark, data_dir))
    assert_same_rows(
        select_columns(result, *BUILDING_KEYS, "sale_count", *median_columns), expected
    )

    features = np.array([[row[name] for name in median_columns] for row in result])
    features[:, :2] = np.log(features[:, :2])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row["segment"] for row in result])
    assert set(segments) == set(range(6))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(6)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.9
    assert ((features - centroids[segments]) ** 2).sum() <= 0.45 * (features**2).sum()
