"""Generic operators match brute-force results under every size-dependent execution strategy."""

import math
import random
from itertools import pairwise

import numpy as np
import pytest

from tests.brute_force import (
    bounds,
    find_clusters,
    edit_distance,
    group_rows,
    is_out_of_bounds,
)
from tests.support import (
    assert_same_rows,
    column,
    make_df,
    get_executed_plan,
    collect_rows,
)
from tidyledger.operators import profiling, sizing, sketches
from tidyledger.operators.components import connected_components
from tidyledger.operators.lookup import Lookup, lookup
from tidyledger.operators.outliers import trim_outliers_iteratively
from tidyledger.operators.quantiles import (
    Quantile,
    median,
    summarize,
    trailing_quantiles,
)
from tidyledger.operators.sequences import OrderedGroups, RunningAggregate
from tidyledger.operators.skew import find_skewed_groups
from tidyledger.operators.spelling import find_closest_spellings, build_one_edit_edges
from tidyledger.operators.survivorship import (
    desc_nulls_last_keys,
    mark_best,
    with_survivor,
)

SCHEMA = "id bigint, key string, value double"


@pytest.fixture
def skewed():
    """Return rows with null keys, null values and ties, about half of them under one hot key."""
    rng = random.Random(7)
    return [
        {
            "id": index,
            "key": rng.choice(["hot", "hot", "hot", None, "", str(rng.randrange(20))]),
            "value": rng.choice(
                [
                    None,
                    5.0,
                    rng.uniform(-9, 9),
                    rng.gauss(5, 0.001),
                    rng.gauss(5, 0.001),
                ]
            ),
        }
        for index in range(400)
    ]


@pytest.fixture
def one_key_in_three(spark, set_limit):
    """Yield 60,000 rows, a third with key 0, treated as a large input. AQE is off so partitions are not coalesced."""
    set_limit(sizing.SMALL_INPUT_BYTES, -1)
    set_limit(sizing.GROUP_ROWS, 500)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield spark.range(0, 60_000, numPartitions=40).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    spark.conf.set("spark.sql.adaptive.enabled", True)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def largest_task_share(df):
    partitions = group_rows(
        collect_rows(df.selectExpr("*", "spark_partition_id() AS task")), "task"
    ).values()
    return max(map(len, partitions)) / sum(map(len, partitions))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_matches_null_keys(spark, at_any_size, skewed, how):
    labels = {"hot": "a", None: "b", "3": "c", "unused": "d"}
    lookup_df = make_df(
        spark,
        [{"key": key, "label": label} for key, label in labels.items()],
        "key string, label string",
    )
    expected = [
        row | ({"label": labels.get(row["key"])} if how in ("left", "inner") else {})
        for row in skewed
        if how == "left" or (row["key"] in labels) == (how != "anti")
    ]
    assert_same_rows(
        lookup(make_df(spark, skewed, SCHEMA), lookup_df, ["key"], how), expected
    )


def test_lookup_broadcasts_only_tables_measured_below_threshold(
    spark, one_key_in_three, set_limit
):
    set_limit(sizing.BROADCAST_BYTES, 10_000)
    narrow_df, wide_df = (
        spark.range(100).selectExpr("id AS key", f"repeat('x', {size}) AS text")
        for size in (1, 1000)
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup(one_key_in_three, narrow_df, ["key"])
    )
    shuffle_lookup = Lookup(wide_df, ["key"])
    assert not shuffle_lookup.fits_broadcast
    assert largest_task_share(shuffle_lookup.join(one_key_in_three)) < 0.2


def test_lookup_does_not_broadcast_based_on_compressed_size(spark, tmp_path):
    spark.range(5000).selectExpr(
        "id AS key", "repeat('x', 20000) AS text"
    ).write.parquet(str(tmp_path / "wide"))
    wide_df = spark.read.parquet(str(tmp_path / "wide"))
    assert sizing.is_small(wide_df)
    for df in (wide_df.select("key"), spark.range(2_000_000).toDF("key")):
        assert (
            "broadcast"
            not in lookup(df, wide_df, ["key"])
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )


def test_task_count_is_monotonic_in_input_size(spark):
    task_counts = [
        sizing.estimate_task_count(spark, int(size))
        for size in np.geomspace(1e9, 1e14, 200)
    ]
    assert (
        task_counts == sorted(task_counts)
        and 1e14 / task_counts[-1] < 256 * sizing.MEBIBYTE
    )


def test_neighbour_collection_spreads_skewed_group_across_partitions(
    spark, request, one_key_in_three
):
    spark.conf.set("spark.sql.shuffle.partitions", 32)
    request.addfinalizer(lambda: spark.conf.set("spark.sql.shuffle.partitions", 8))
    neighbours_df = OrderedGroups.of(one_key_in_three, ["key"], ["id"]).around(
        "near", "id", "id div 3", 2
    )
    assert largest_task_share(neighbours_df) < 0.2
    for row in collect_rows(neighbours_df.where("key = 0")):
        assert sorted(row["near"]) == [
            *range(max(row["id"] - 6, 0), min(row["id"] + 7, 60_000), 3)
        ]


def test_only_skewed_groups_are_reported(one_key_in_three):
    assert column(find_skewed_groups(one_key_in_three, ["key"]), "key", by="key") == [0]
    assert find_skewed_groups(one_key_in_three, ["id"], row_id=["id"]) is None


def test_survivorship_selects_top_ranked_row_per_key(spark, at_any_size, skewed):
    skewed += [
        {"id": 400, "key": "hot", "value": math.nan},
        {"id": 401, "key": "unpriced", "value": None},
    ]
    groups = group_rows([row for row in skewed if row["id"] >= 10], "key")
    best_ids = {
        key: min(
            rows,
            key=lambda row: (
                -row["value"] if (row["value"] or math.nan) > -math.inf else math.inf
            ),
        )["id"]
        for (key,), rows in groups.items()
    }
    df = make_df(spark, skewed, SCHEMA)
    marked_df = mark_best(
        df, ["key"], desc_nulls_last_keys("value"), ["id"], competes="id >= 10"
    )
    assert_same_rows(
        marked_df, [row | {"is_best": row["id"] in best_ids.values()} for row in skewed]
    )
    expected = [
        row | {"survivor": best_ids[key], "key_rows": len(group)}
        for (key,), group in groups.items()
        for row in group
    ]
    assert_same_rows(
        with_survivor(
            df.where("id >= 10"), ["key"], desc_nulls_last_keys("value"), "id"
        ),
        expected,
    )


def test_ranking_spreads_hot_key_across_partitions(one_key_in_three):
    marked_df = mark_best(one_key_in_three, ["key"], ["-id"], ["id"])
    assert largest_task_share(marked_df) < 0.2
    assert column(marked_df.where("is_best AND key = 0"), "id", by="id") == [59_997]


def test_quantiles_are_exact(spark, at_any_size, skewed):
    skewed += [
        {"id": 0, "key": "hot", "value": value} for value in (1e300, -1e300, 0.0, -0.0)
    ]
    skewed += [
        {"id": 0, "key": "adjacent", "value": 1 + step * 2.0**-52} for step in range(40)
    ]
    skewed += [{"id": 0, "key": "valueless", "value": None}] * 30
    fractions = {"least": 0.0, "q1": 0.25, "p90": 0.9, "most": 1.0}
    expected = []
    for (key,), rows in group_rows(skewed, "key").items():
        values = [row["value"] for row in rows if row["value"] is not None]
        stats = {
            name: float(np.quantile(values, fraction)) if values else None
            for name, fraction in fractions.items()
        }
        median_id = float(np.median([row["id"] for row in rows]))
        expected.append({"key": key, "size": len(rows), "middle": median_id} | stats)
    quantiles = {
        name: Quantile("value", fraction) for name, fraction in fractions.items()
    }
    result_df = summarize(
        make_df(spark, skewed, SCHEMA),
        ["key"],
        size="count(*)",
        middle=median("id"),
        **quantiles,
    )
    assert_same_rows(result_df, expected, tolerance=1e-14)
    assert "collect_list" not in get_executed_plan(result_df)


def test_trailing_quantiles_cover_exactly_the_preceding_periods(spark, at_any_size):
    periods = {0: [*range(30), None], 1: [7.5], 4: [None]}
    rows = [
        {"id": period, "key": None, "value": value}
        for period, values in periods.items()
        for value in values
    ]
    expected = {1: (30, 14.5), 2: (31, 14.0), 3: (1, 7.5), 5: (0, None), 6: (0, None)}
    result_df = trailing_quantiles(
        make_df(spark, rows, SCHEMA), ["key"], "id", 2, "value", middle=0.5
    )
    assert {
        row["id"]: (row["value_count"], row["middle"])
        for row in collect_rows(result_df)
    } == expected


def test_iterative_trimming_detects_masked_outliers(spark, at_any_size):
    groups = {
        "many": [*range(100, 120), 134, 137, 500, 600, 700, 800, 900],
        "few": [1, 2, 90],
        "flat": [5] * 20 + [6],
    }
    rows = [
        {"key": key, "value": float(value)}
        for key, values in groups.items()
        for value in values
    ]
    rows = [row | {"id": index, "removed_in": None} for index, row in enumerate(rows)]
    for iteration in range(1, 9):
        for remaining in group_rows(
            [row for row in rows if not row["removed_in"]], "key"
        ).values():
            group_bounds = bounds([row["value"] for row in remaining])
            for row in remaining:
                row["removed_in"] = (
                    iteration if is_out_of_bounds(row["value"], *group_bounds) else None
                )
    assert max(row["removed_in"] or 0 for row in rows) > 1
    assert_same_rows(
        trim_outliers_iteratively(make_df(spark, rows, SCHEMA), ["key"], "value", 1.5),
        rows,
    )


def test_running_aggregates_span_slice_boundaries(spark, at_any_size, skewed):
    expected = [
        row
        | {
            "before": index or None,
            "next_id": rows[index + 1]["id"] if rows[index + 1 :] else None,
        }
        for rows in group_rows(skewed, "key").values()
        for index, row in enumerate(rows)
    ]
    groups = OrderedGroups.of(make_df(spark, skewed[::-1], SCHEMA), ["key"], ["id"])
    result = groups.looking_back(before=RunningAggregate("sum", "1")).looking_ahead(
        next_id=RunningAggregate("min", "id")
    )
    assert_same_rows(result.rows, expected)


def test_connected_components_of_chain_and_star_graphs(spark, at_any_size):
    chain = random.Random(1).sample(range(-100, 100), 120)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(1001, 1030)),
        (2**62, 2**62 + 1),
        (2**62 + 1, 2**62),
    ]
    edges_df = make_df(
        spark,
        [{"left": left, "right": right} for left, right in edges],
        "left bigint, right bigint",
    )
    components = group_rows(
        collect_rows(connected_components(edges_df)), "component"
    ).values()
    expected = [sorted(chain), list(range(1000, 1030)), [2**62, 2**62 + 1]]
    assert (
        sorted(sorted(row["node"] for row in rows) for rows in components) == expected
    )
    assert connected_components(edges_df.limit(0)).isEmpty()


def generate_misspellings(count, seed):
    """Generate distinct strings by applying up to three random edits to short, long and empty base strings."""
    rng, texts = random.Random(seed), set()
    while len(texts) < count:
        chars = list(
            rng.choice(["", "AB", "MILL 12", "É😀" * 23 + "ROAD", "THE LONG WAY " * 20])
        )
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randrange(2)] = rng.choice(["", "A", "1", "😀"])
        texts.add("".join(chars))
    return sorted(texts)


def test_closest_spellings_match_every_value_within_two_edits(spark):
    texts = generate_misspellings(150, seed=2)
    known = {text: index % 3 for index, text in enumerate(texts[::2])}
    unknown = texts[1::2]
    nearest = {
        text: min(
            (edit_distance(text, other, 2), -known[other], other) for other in known
        )
        for text in unknown
    }
    expected = [
        {
            "scope": "s",
            "value": text,
            "suggestion": other,
            "distance": distance,
            "weight": known[other],
        }
        for text, (distance, _, other) in nearest.items()
        if distance <= 2
    ]
    schema = "scope string, value string, weight bigint"
    candidates = [
        {"scope": "s", "value": text, "weight": weight}
        for text, weight in known.items()
    ]
    candidates += [
        {"scope": "other", "value": text + "A", "weight": 9} for text in unknown
    ]
    unknown_df = make_df(
        spark, [{"scope": "s", "value": text} for text in unknown], schema
    )
    assert_same_rows(
        find_closest_spellings(
            unknown_df, make_df(spark, candidates, schema), ["scope"]
        ),
        expected,
    )


def test_closest_spellings_distinguish_long_similar_strings(spark):
    def make_text(number, prefix="T", suffix="."):
        return f"{prefix}{'HE LONG WAY ' * 6}{f'{number:03d}' * 3}{suffix}"

    def make_values_df(texts):
        return make_df(
            spark,
            [{"value": value, "weight": 1} for value in texts],
            "value string, weight bigint",
        )

    corrections = {
        make_text(number, prefix="", suffix="!"): make_text(number)
        for number in range(200)
    }
    expected = [
        {"value": value, "suggestion": suggestion, "distance": 2, "weight": 1}
        for value, suggestion in corrections.items()
    ]
    assert_same_rows(
        find_closest_spellings(
            make_values_df([*corrections, make_text(999)]),
            make_values_df(corrections.values()),
            [],
        ),
        expected,
    )


def test_one_edit_edges_give_same_clusters_as_pairwise_comparison(spark):
    texts = generate_misspellings(150, seed=3)
    df = make_df(
        spark,
        [{"id": index, "text": text} for index, text in enumerate(texts)],
        "id bigint, text string",
    )
    edges = {
        frozenset(row.values())
        for row in collect_rows(build_one_edit_edges(df, "id", "text", [], fixed="12"))
    }

    def is_match(a, b):
        digits = ([char for char in texts[index] if char in "12"] for index in (a, b))
        return edit_distance(texts[a], texts[b], 1) == 1 and next(digits) == next(
            digits
        )

    assert all(is_match(*edge) for edge in edges)
    assert len(
        find_clusters(range(150), lambda a, b: frozenset([a, b]) in edges)
    ) == len(find_clusters(range(150), is_match))


def test_profiling_handles_edge_cases_and_empty_tables(spark):
    df = make_df(
        spark,
        [{"a b": text} for text in ("90", "90.0", "", None, "90", " ")],
        "`a b` string, n int",
    )
    assert [*map(tuple, profiling.column_profile(df).collect())] == [
        ("a b", "string", 6, 1, 16.6667, 4),
        ("n", "int", 6, 6, 100.0, 0),
    ]
    assert [*map(tuple, sketches.approx_profile(df).collect())] == [
        ("a b", 6, 1, 4),
        ("n", 6, 6, 0),
    ]
    assert tuple(profiling.column_profile(df.limit(0)).first()) == (
        "a b",
        "string",
        0,
        0,
        None,
        0,
    )
    assert tuple(sketches.approx_profile(df.limit(0)).first()) == ("a b", 0, 0, 0)
    assert collect_rows(sketches.frequent_values(df, ["a b", "n"], share=0.3)) == [
        {"column_name": "a b", "value": "90", "count_estimate": 2}
    ]
