"""End-to-end and per-stage tests for the corpus pipeline. All PII is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    write_data_dir,
    make_documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from tidyledger.llm.sources import read_corpus_table


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [
        {"text": random_text(n, 60), "source": "ab"[n % 4 == 0]} for n in range(40)
    ]
    edge_cases = [
        {"doc_id": 100, "text": None},
        {"doc_id": 101, "text": "12 34"},
        {"doc_id": 102, "text": random_text(0, 60).upper()},
        {"doc_id": 103, "text": random_text(1, 59)},
        {"doc_id": 2} | clean_rows[2],
        {
            "doc_id": 104,
            "text": f"{random_text(99, 3000)} me@mail.example",
            "source": "b",
        },
        {"doc_id": None, "text": random_text(98, 60), "lang": None, "source": None},
    ]
    docs = with_conflicting_columns(make_documents(spark, *clean_rows, *edge_cases))
    data_dir = write_data_dir(tmp_path, docs)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        input_df = docs
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        results[name] = collect_rows(docs)
        assert (
            name == "packing"
            or docs.dtypes == input_df.dtypes
            and preserves_conflicting_columns(results[name])
        )

    ids = {
        name: Counter(row["doc_id"] for row in rows) for name, rows in results.items()
    }
    assert ids["language_id"] == Counter([*range(40), 102, 103, 2, 104, None])
    assert ids["near_dedup"] == ids["pii"] == Counter([*range(40), 104, None])
    assert {row["text"] for row in results["pii"]} - {
        row["text"] for row in results["near_dedup"]
    } == {f"{random_text(99, 3000)} [EMAIL]"}
    assert all(row["n_chars"] == len(row["text"]) for row in results["pii"])
    assert ids["mixing"][None] == 3 and len(ids["mixing"]) < len(ids["pii"])
    assert (
        Counter(row["doc_id"] for row in results["packing"] if row["piece"] == 0)
        == ids["mixing"]
    )
    assert_same_rows(corpus_pipeline.run(spark, data_dir), results["packing"])


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [0, 0, 3]),
        ("near_dedup", [0, 1, 2, 3, None]),
        ("pii", [0, 0, 1, 2, 3, None]),
        ("mixing", [0, 0, 3]),
        ("packing", [0, 0, 3]),
    ],
)
def test_each_stage_handles_unfiltered_edge_case_rows(spark, tmp_path, name, expected):
    duplicate = {"doc_id": 0, "text": random_text(0, 60)}
    null_row = dict.fromkeys(["doc_id", "text", "lang", "source"])
    docs = with_conflicting_columns(
        make_documents(
            spark, duplicate, None, "", random_text(3, 20_000), duplicate, null_row
        )
    )
    data_dir = write_data_dir(tmp_path, docs)
    rows = collect_rows(
        dict(corpus_pipeline.STAGES)[name](
            spark, read_corpus_table(spark, data_dir), data_dir
        )
    )
    assert Counter(row["doc_id"] for row in rows if not row.get("piece")) == Counter(
        expected
    )
    assert name == "packing" or preserves_conflicting_columns(rows)


def test_language_filter_keeps_all_rows_of_unlabelled_corpus(spark, tmp_path):
    docs = make_documents(
        spark,
        *(
            {"text": text, "lang": None}
            for text in (random_text(0, 60), random_text(1, 60), None)
        ),
    )
    assert_same_rows(
        corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)),
        collect_rows(docs),
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_rows(
            corpus_pipeline.run(spark, write_data_dir(tmp_path, make_documents(spark)))
        )
        == []
    )
