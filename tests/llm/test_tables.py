"""Tests for the DataFrame helpers shared by the corpus operators."""

import re
from collections import Counter

import pytest

from tests.llm.corpora import make_documents
from tests.support import column, get_executed_plan
from tidyledger.llm.tables import (
    left_join_by_key,
    select_by_key,
    replicate_rows,
    row_key,
    stored,
)

KEY = row_key("doc_id", "text")


@pytest.fixture
def sides(spark):
    """Yield materialized documents and a narrow table keyed by document, with auto-broadcast disabled."""
    docs = stored(make_documents(spark, "a", "b"), "docs")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield docs, stored(docs.selectExpr(f"{KEY} AS key", "1 AS verdict"), "verdicts")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_select_by_key_shuffles_each_side_once(sides):
    docs, verdicts = sides
    assert get_executed_plan(select_by_key(docs, KEY, verdicts)).count("Exchange") == 2


def test_left_join_computes_join_key_before_shuffle(sides):
    docs, verdicts = sides
    assert not re.search(
        "Exchange.*text",
        get_executed_plan(
            left_join_by_key(docs, KEY, verdicts).select("doc_id", "verdict")
        ),
    )


def test_replicate_rows_supports_counts_above_array_size_limit(spark):
    replicated_df = replicate_rows(
        spark.range(1).selectExpr("id", "150000L AS copy"), "copy", "id"
    )
    assert column(replicated_df, "copy", "copy") == [*range(150_000)]


def test_replicate_rows_spreads_skewed_row_across_partitions(spark, as_if_huge):
    replicated_df = replicate_rows(
        spark.range(3).selectExpr("id", "if(id = 0, 8000L, id) AS copy"), "copy", "id"
    )
    rows = replicated_df.selectExpr(
        "id", "copy", "spark_partition_id() AS task"
    ).collect()
    assert sorted((row.id, row.copy) for row in rows) == [
        *((0, n) for n in range(8000)),
        (1, 0),
        (2, 0),
        (2, 1),
    ]
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 5
