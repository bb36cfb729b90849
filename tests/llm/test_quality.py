"""Tests for text quality metrics and boilerplate removal."""

import random
from collections import Counter

import duckdb

from tests.llm.corpora import (
    write_data_dir,
    make_documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, column, get_executed_plan, collect_rows
from tidyledger.llm.definitions import get_query_definition
from tidyledger.llm.quality import BoilerplateLimits, remove_boilerplate, text_metrics
from tidyledger.llm.queries import line_frequency_quality

TWO_DOCUMENT_LIMITS = BoilerplateLimits(max_documents=2)


def plain_measures(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        ),
    }


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "a\x01",
        "1",
        "10",
        "😀",
        "é",
        "#",
        "<|>",
        " ",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(300)]
    texts += [
        None,
        "",
        " \n \n",
        "a a a",
        "a a a a",
        random_text(0, 60_000) + "\n" + random_text(0, 20_000),
        "x " * 100_000,
    ]
    metrics_df = make_documents(spark, *texts).selectExpr(
        "doc_id", f"{text_metrics('text')} AS measures"
    )
    assert column(metrics_df, "measures", by="doc_id") == list(
        map(plain_measures, texts)
    )


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    """Among 400,000 distinct trigrams, about 18 pairs collide on 32 bits of their hashes."""
    docs = make_documents(spark, " ".join(map(str, range(400_000))))
    assert (
        docs.selectExpr(f"{text_metrics('text')} AS measures")
        .first()
        .measures.n_repeat_words
        == 0
    )


def test_lines_are_counted_once_per_document_and_host(spark, at_any_size):
    docs = make_documents(
        spark,
        "Page 1 of 9!\nthe first long body\n---\n",
        "the second long body\nPAGE 22 of 30\n---",
        "page 3 of 9\nhi\npage 4 of 9\n---",
        {"text": "page 1 of 9", "source": "elsewhere"},
        "twice\ntwice\ntwice\ntwice",
    )
    result = collect_rows(remove_boilerplate(docs, limits=TWO_DOCUMENT_LIMITS))
    assert column(result, "clean_text", by="doc_id") == [
        "the first long body\n---\n",
        "the second long body\n---",
        "hi\n---",
        "page 1 of 9",
        "twice\ntwice\ntwice\ntwice",
    ]
    assert column(result, "n_removed_lines", by="doc_id") == [1, 1, 2, 0, 0]
    assert column(result, "depleted", by="doc_id") == [False, False, True, False, False]


def test_small_hosts_use_relative_document_frequency(spark):
    small_host_rows = [
        {"text": f"menu\n{random_text(n, 9)}", "source": None} for n in range(5)
    ]
    large_host_rows = [
        {"text": "menu\n" * (n < 5) + random_text(n, 9), "source": "large"}
        for n in range(20)
    ]
    result = remove_boilerplate(
        make_documents(spark, *small_host_rows, *large_host_rows)
    )
    assert column(result, "n_removed_lines", by="doc_id") == [1] * 5 + [0] * 20


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    duplicates = [{"doc_id": 7, "text": "only one document"}] * 4
    null_id_rows = [
        {"doc_id": None, "text": f"footer\nbody {letter * 9}"} for letter in "xyz"
    ]
    docs = make_documents(spark, None, "", *duplicates, *null_id_rows, null_id_rows[0])
    result = collect_rows(
        remove_boilerplate(
            with_conflicting_columns(docs, "depleted", "clean_text"),
            limits=TWO_DOCUMENT_LIMITS,
        )
    )
    expected = [
        None,
        "",
        *["only one document"] * 4,
        *(f"body {letter * 9}" for letter in "xyzx"),
    ]
    assert Counter(row["clean_text"] for row in result) == Counter(expected)
    assert not any(row["depleted"] for row in result) and preserves_conflicting_columns(
        result
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_rows(
            line_frequency_quality(
                spark, write_data_dir(tmp_path, make_documents(spark))
            )
        )
        == []
    )


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark, corpus_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    result = line_frequency_quality(spark, corpus_dir)
    assert_same_rows(
        result,
        conn.sql(get_query_definition("line_frequency_quality"))
        .to_arrow_table()
        .to_pylist(),
    )
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)
