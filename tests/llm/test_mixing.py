"""Tests for source mixing by systematic sampling."""

import math
from collections import Counter

import pytest

from tests.llm.corpora import (
    write_data_dir,
    make_documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, make_df, read_rows, collect_rows
from tidyledger.llm.mixing import MixConfig, mix_sources, plan_mix
from tidyledger.llm.queries import source_mix


def make_weights(spark, *pairs):
    return make_df(
        spark,
        [{"source": name, "weight": weight} for name, weight in pairs],
        "source string, weight double",
    )


def reference_targets(sizes):
    weights = {
        name: 1 + i % 3
        for i, name in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name in weights
            if words_per_weight * weights[name] > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | {
                name: words_per_weight * weight for name, weight in weights.items()
            }
        targets |= {name: 3 * sizes[name] for name in capped_sources}
        weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_sources
        }


def assert_matches_targets(result, docs):
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    assert Counter(row["doc_id"] for row in result) == Counter(
        doc["doc_id"] for doc in docs
    )
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in result if row["source"] == source]
        assert all(
            row["target"] == pytest.approx(target)
            and row["source_size"] == sizes[source]
            for row in source_rows
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )
        rate = target / max(sizes[source], 1)
        assert all(
            math.floor(rate) <= row["copies"] <= math.ceil(rate) <= 3
            for row in source_rows
            if row["size"]
        )


def test_query_matches_reference_targets(spark, corpus_dir):
    assert_matches_targets(
        collect_rows(source_mix(spark, corpus_dir)), read_rows(corpus_dir, "documents")
    )


def test_redistributes_excess_with_skewed_source(spark, tmp_path, at_any_size):
    counts = {"hot": 400, "a": 1, "B": 12, "é": 25, "😀": 40, "￿": 60, None: 30}
    rows = [
        {"source": name, "text": "w " * (1 + n % 17)}
        for name, count in counts.items()
        for n in range(count)
    ]
    edge_cases = [
        {"source": "mute", "text": None},
        {"source": "hot", "text": ""},
        *[{"doc_id": None, "text": "x y"}] * 3,
    ]
    docs = make_documents(spark, *rows, *edge_cases)
    assert_matches_targets(
        collect_rows(source_mix(spark, write_data_dir(tmp_path, docs))),
        collect_rows(docs),
    )


def test_plan_depends_on_seed_but_not_partitioning(spark):
    docs = make_documents(spark, *["w"] * 200)
    weights = make_weights(spark, ("s", 1))
    plan = collect_rows(plan_mix(docs, weights, MixConfig(scale=0.3)))
    assert sum(row["copies"] for row in plan) == 60
    assert_same_rows(plan_mix(docs.repartition(7), weights, MixConfig(scale=0.3)), plan)
    reseeded_plan = collect_rows(plan_mix(docs, weights, MixConfig(scale=0.3, seed=1)))
    assert {row["doc_id"] for row in reseeded_plan if row["copies"]} != {
        row["doc_id"] for row in plan if row["copies"]
    }


def test_mix_upsamples_whole_rows_and_drops_unweighted_sources(spark):
    duplicates = [{"doc_id": None, "source": None, "text": "twin"}] * 2
    docs = make_documents(
        spark, *duplicates, "w " * 300_000, {"source": "banned", "text": "w"}
    )
    weights = make_weights(
        spark, (None, 1), (None, 1), ("banned", 0), ("s", math.nan), ("absent", 5)
    )
    result = collect_rows(
        mix_sources(with_conflicting_columns(docs, "copies"), weights)
    )
    assert [row["text"] for row in result] == [
        "twin"
    ] * 6 and preserves_conflicting_columns(result)


def test_heavily_duplicated_rows_are_spread_across_partitions(spark, as_if_huge):
    docs = make_documents(spark, *[{"doc_id": None, "text": "twin"}] * 6000, "other")
    mixed = (
        mix_sources(docs, make_weights(spark, ("s", 1)))
        .selectExpr("text", "spark_partition_id() AS task")
        .collect()
    )
    assert Counter(row.text for row in mixed) == {"twin": 6000, "other": 1}
    assert max(Counter(row.task for row in mixed).values()) < len(mixed) / 5


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_has_zero_targets(spark, tmp_path, texts):
    result = collect_rows(
        source_mix(spark, write_data_dir(tmp_path, make_documents(spark, *texts)))
    )
    assert [(row["target"], row["taken"]) for row in result] == [(0, 0)] * len(texts)
