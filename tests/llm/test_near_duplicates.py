"""Tests for near-duplicate grouping against a brute-force pairwise reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    make_documents,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, read_rows, collect_rows
from tidyledger.llm.hyperminhash import (
    band_keys,
    estimate_similarity,
    shingle_set,
    build_sketch,
)
from tidyledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tidyledger.llm.queries import near_duplicate_groups
from tidyledger.operators.sizing import GROUP_VALUES


def reference_groups(rows):
    shingles = {}
    for row in rows:
        words = [word.encode().lower() for word in split_words(row["text"])]
        shingles[row["doc_id"]] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        } - {()}
    labels = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if (
            overlap
            and labels[left] != labels[right]
            and 100 * overlap >= 75 * len(shingles[left] | shingles[right])
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        {
            "doc_id": n,
            "n_shingles": len(shingles[n]),
            "component_id": labels[n],
            "kept": labels[n] == n,
        }
        for n in shingles
    ]


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = random_text(rng.random(), 1)
    return " ".join(words)


def edge_case_texts():
    chain_words = random_text("chain", 500).split()
    chain = [" ".join(chain_words[i : i + 100]) for i in range(0, 400, 10)]
    large_cluster = [
        apply_random_edits(random_text("crowd", 120), n % 5, n) for n in range(150)
    ]
    templated = [
        f"{random_text('template', 60)} {random_text(n, 5 + n % 20)}" for n in range(80)
    ]
    # Sets of 3n and 4n shingles are exactly at the Jaccard threshold; sets of 3n and 4n + 1 fall just below it.
    sizes = [(3 * n, 4 * n + extra) for n in (1, 2, 9, 80) for extra in (0, 1)]
    borderline = [random_text(str(pair), 4 + size) for pair in sizes for size in pair]
    short_texts = [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one  two",
        "one\ttwo",
        "É",
        "é",
        "a b",
        "a b",
        "x " * 9,
        "x " * 5,
    ]
    long_text = random_text("long", 50_000)
    texts = [
        *chain,
        *large_cluster,
        *templated,
        *borderline,
        *short_texts,
        long_text,
        apply_random_edits(long_text, 900, 0),
    ]
    random.Random(4).shuffle(texts)
    return texts


def test_groups_match_pairwise_reference(spark):
    docs = make_documents(spark, *edge_case_texts())
    assert_same_rows(group_near_duplicates(docs), reference_groups(collect_rows(docs)))


def test_splitting_skewed_buckets_preserves_groups(spark, as_if_huge, set_limit):
    set_limit(GROUP_VALUES, 400)
    docs = make_documents(spark, *edge_case_texts())
    assert_same_rows(
        group_near_duplicates(docs, SimilarityConfig(block_shingles=9000)),
        reference_groups(collect_rows(docs)),
    )


def test_query_matches_pairwise_reference(spark, corpus_dir):
    assert_same_rows(
        near_duplicate_groups(spark, corpus_dir),
        reference_groups(read_rows(corpus_dir, "documents")),
    )


def test_keeps_exactly_one_row_per_group(spark):
    text = random_text(1, 100)
    other_text = random_text(2, 100)
    rows = [(5, text), (5, text), (None, text), (9, apply_random_edits(text, 1, 0))]
    rows += [(5, other_text), (None, "a"), (None, "A"), (1, None)]
    docs = with_conflicting_columns(
        make_documents(spark, *({"doc_id": n, "text": text} for n, text in rows)),
        "first",
    )
    result = collect_rows(drop_near_duplicates(docs))
    actual = Counter(
        (row["doc_id"], row["text"] and row["text"].lower()) for row in result
    )
    assert actual == Counter(
        [(5, text), (5, other_text), (None, "a"), (1, None)]
    ) and preserves_conflicting_columns(result)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(group_near_duplicates(make_documents(spark))) == []


@pytest.mark.parametrize("size", [2, 20, 2000])
def test_sketches_match_expected_similarity_and_band_collision_rate(size):
    estimates, band_collisions = [], []
    for seed in range(100):
        sketches = np.stack(
            [
                build_sketch(shingle_set(random_text(seed, 4 + n * size).encode(), 5))
                for n in (3, 4)
            ]
        )
        estimates.append(estimate_similarity(sketches[0], sketches[1:])[0])
        band_collisions.append(np.equal(*band_keys(sketches, 4)))
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.015)
    assert np.mean(band_collisions) == pytest.approx(0.75**4, abs=0.035)
