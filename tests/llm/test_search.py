"""Tests for exact top-k search against a brute-force reference."""

import math

import duckdb
import numpy as np
import pytest

from tests.llm.corpora import write_data_dir, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_rows
from tidyledger.llm.definitions import get_query_definition
from tidyledger.llm.queries import inner_product_neighbours
from tidyledger.llm.search import SearchConfig, bounding_vectors, top_inner_products


def make_vectors(spark, pairs):
    return make_df(
        spark,
        [{"vec_id": vec_id, "vector": vector} for vec_id, vector in pairs],
        "vec_id bigint, vector array<bigint>",
    )


def reference_top_k(queries, items, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(x * y for x, y in zip(query, item)), item_id)
            for item_id, item in items
            if item_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:k], start=1):
            yield {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": -negated_score,
            }


@pytest.mark.parametrize(
    "tuning", [SearchConfig(), SearchConfig(100, 16, 0.5), SearchConfig(2, 50, 1.0)]
)
def test_pruned_search_matches_brute_force(spark, tuning):
    rng = np.random.default_rng(7)
    skewed = (
        rng.normal(size=(400, 12))
        * np.geomspace(30, 1, 12)
        * rng.lognormal(0, 1.5, (400, 1))
    )
    tied = [*rng.integers(-1, 2, (150, 12)).tolist(), *[[3] * 12] * 100]
    edge_cases = [[0] * 12, [], [5], [1] * 20, [2**30, 1], [2**30, 2], [-(2**30)]]
    items = list(enumerate([*edge_cases, *skewed.astype(int).tolist(), *tied]))
    items.append(items[20])
    queries = [*items[:7], *items[7:-1:12]]
    result = top_inner_products(
        make_vectors(spark, queries * 2),
        make_vectors(spark, items),
        5,
        skip_own_id=True,
        tuning=tuning,
    )
    assert_same_rows(result, reference_top_k(queries, items, 5))


def test_upper_bounds_are_valid_and_tight_for_near_low_rank_vectors():
    items = (
        np.random.default_rng(8).normal(size=(300, 16)) * ([1000] * 3 + [10] * 13)
    ).astype(int)
    bound_vectors = bounding_vectors(items, np.linalg.svd(items)[2][:3].T)
    slack = bound_vectors @ bound_vectors.T - items @ items.T
    assert slack.min() >= 0 and slack.max() < 0.01 * (items @ items.T).std()


def test_excludes_invalid_vectors(spark, tmp_path):
    embeddings = {0: [1, -0.001], 1: [0.5, 1], None: [1, 1]}
    embeddings |= {
        2: None,
        3: [None, 1],
        4: [math.nan, 1],
        5: [3e38, 1],
        20: [math.inf, 1],
    }
    rows = [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in embeddings.items()
    ]
    embeddings_df = make_df(spark, rows, "vec_id bigint, embedding array<float>")
    result = inner_product_neighbours(
        spark, write_data_dir(tmp_path, embeddings_df, "embeddings")
    )
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_rows(result) == [
        {"query_id": 0, "rank": 1, "vec_id": 1, "score": 64 * 32 - 64}
    ]


@pytest.mark.parametrize("asked, offered", [(0, 1), (1, 0), (1, 1)])
def test_handles_empty_inputs_and_conflicting_columns(spark, asked, offered):
    input_dfs = (
        with_conflicting_columns(make_vectors(spark, [(1, [2])] * count), "floor")
        for count in (asked, offered)
    )
    assert [
        row["score"] for row in collect_rows(top_inner_products(*input_dfs, 3))
    ] == [4] * asked * offered


def test_query_matches_sql_definition(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = (
        connection.sql(get_query_definition("inner_product_neighbours"))
        .to_arrow_table()
        .to_pylist()
    )
    assert_same_rows(inner_product_neighbours(spark, corpus_dir), expected)
