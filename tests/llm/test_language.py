"""Tests for compression-based language identification."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    write_data_dir,
    make_documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import column, read_rows, collect_rows
from tidyledger.llm.language import LanguageModel
from tidyledger.llm.queries import language_predictions

ALPHABETS = {"aa": "abcdeé", "bb": "defghñ"}


def labelled_docs(spark):
    rows = (
        {"lang": lang, "text": random_text(n, 80, ALPHABETS[lang])}
        for lang in ALPHABETS
        for n in range(5)
    )
    return make_documents(spark, *rows)


def reference_code_length(text, training_texts, order):
    """Compute the code length in bits, one byte at a time, using PPM method C with full exclusion."""
    context_counts = defaultdict(Counter)
    for data in (b" " * order + sample.encode() for sample in training_texts):
        for i in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[i - length : i]][data[i]] += 1
    data, bits = b" " * order + text.lower().encode(), 0.0
    for i in range(order, len(data)):
        excluded = set()
        for counts in filter(
            None,
            (context_counts[data[i - length : i]] for length in range(order, -1, -1)),
        ):
            mass = sum(n for byte, n in counts.items() if byte not in excluded) + len(
                counts
            )
            bits += math.log2(mass / (counts[data[i]] or len(counts)))
            if counts[data[i]]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 4, 6])
def test_code_lengths_match_reference(spark, order):
    training = {
        lang: [
            row["text"]
            for row in collect_rows(labelled_docs(spark))
            if row["lang"] == lang
        ]
        for lang in ALPHABETS
    }
    texts = [
        random_text(9, 8000, ALPHABETS["aa"]).upper(),
        random_text(9, 30, ALPHABETS["bb"]),
        "ded",
        "ж😀 zz",
    ]
    result = collect_rows(
        LanguageModel.fit(labelled_docs(spark), order).predict(
            make_documents(spark, *texts)
        )
    )
    for row in result:
        bits = {
            lang: reference_code_length(row["text"], samples, order)
            for lang, samples in training.items()
        }
        min_bits = min(bits.values())
        assert bits[row["lang_pred"]] == min_bits
        assert row["bits_per_byte"] == pytest.approx(
            min_bits / len(row["text"].encode())
        )
        assert row["score"] == pytest.approx(
            1 / sum(2 ** (min_bits - lang_bits) for lang_bits in bits.values())
        )


def test_pruned_model_respects_max_grams_and_stays_normalized(spark):
    model = LanguageModel.fit(labelled_docs(spark), max_grams=600)
    assert 300 < sum(len(tree.grams) for tree in model.trees.values()) <= 600
    for context in (b"abcd", b" ded", b"????"):
        grams = int.from_bytes(b"\x01" + context) << 8 | np.arange(256)
        assert np.exp2(
            -model.trees["aa"].code_lengths(grams, 4)
        ).sum() == pytest.approx(1)


def test_handles_edge_case_rows_ties_and_conflicting_columns(spark):
    same_text_rows = [
        {"lang": lang, "text": "same words"} for lang in ("zz", "yy", None)
    ]
    training_df = make_documents(spark, *same_text_rows, {"lang": "xx", "text": None})
    model = LanguageModel.fit(with_conflicting_columns(training_df, "gram", "n"))
    unlabelled = {"doc_id": 4, "text": "same", "lang": None}
    docs = make_documents(
        spark, None, "", "12 + 3", "same", "same " * 1_000_000, unlabelled
    )
    result = collect_rows(
        model.predict(with_conflicting_columns(docs, "score")).drop("text")
    )
    assert column(result, "lang_pred", by="doc_id") == ["und"] * 3 + ["yy"] * 3
    assert column(result, "score", by="doc_id") == [0, 0, 0, 0.5, 0.5, 0.5]
    assert preserves_conflicting_columns(result)


def test_predicts_undetermined_without_training_data(spark):
    model = LanguageModel.fit(make_documents(spark))
    assert column(
        model.predict(make_documents(spark, "words")), "lang_pred", by="doc_id"
    ) == ["und"]
    assert collect_rows(model.predict(make_documents(spark))) == []


def test_rejects_unknown_scripts_and_texts_without_letters(spark):
    docs = make_documents(
        spark,
        random_text(7, 20, ALPHABETS["aa"]),
        random_text(7, 20, "абвгд"),
        "123",
        None,
    )
    identified_df = LanguageModel.fit(labelled_docs(spark)).keep_identified(docs)
    assert identified_df.columns == docs.columns and column(
        identified_df, "doc_id", by="doc_id"
    ) == [0]


def test_classifies_held_out_documents_accurately(spark, corpus_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_rows(corpus_dir, "documents")
        if row["text"] and row["lang"]
    }
    result = collect_rows(language_predictions(spark, corpus_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in result
    )
    correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in result
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert sum(correct) >= 0.98 * len(correct) > 0


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = [
        "hidden" if zlib.crc32(str(n).encode()) % 4 == 2 else "seen" for n in range(20)
    ]
    docs = make_documents(
        spark, *({"lang": label, "text": f"{label} text"} for label in labels)
    )
    assert {
        row["lang_pred"]
        for row in collect_rows(
            language_predictions(spark, write_data_dir(tmp_path, docs))
        )
    } == {"seen"}
