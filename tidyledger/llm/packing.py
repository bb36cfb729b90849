"""Build training batches that minimize padding for a given number of length buckets.

Spark computes a histogram of sequence lengths over the whole corpus. Dynamic programming then chooses
the bucket boundaries to pad to, and each bucket's sequences are batched up to a token budget.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame

from tidyledger.llm.tables import (
    replicate_rows,
    row_key,
    stored,
    materialize_with_cleanup,
    with_exclusive_prefix_sum,
)
from tidyledger.llm.tokens import Tokenizer
from tidyledger.operators.frames import aggregate, comma_join, with_columns
from tidyledger.operators.lookup import salted_join

_KEY = row_key("doc_id", "text")


@dataclass(frozen=True)
class Packing:
    """Batching limits: `max_length` tokens per sequence, `buckets` padded lengths and `batch_tokens` per batch."""

    max_length: int = 4096
    buckets: int = 16
    batch_tokens: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        if self.buckets < 1 or not 1 <= self.max_length <= self.batch_tokens:
            raise ValueError(
                "Packing needs a bucket, and a batch must hold the longest sequence"
            )


def optimal_boundaries(histogram: Mapping[int, int], max_buckets: int) -> list[int]:
    """Return at most `max_buckets` ascending bucket boundaries that minimize total padding.

    `costs[j]` is the minimum padded size of the sequences with the j shortest lengths. The optimal start
    of the last bucket is non-decreasing in j, so divide and conquer takes O(n log n) per additional bucket.
    """
    lengths = sorted(histogram)
    if len(lengths) <= max_buckets:
        return lengths
    prefix_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    costs = prefix_counts * [0, *lengths]
    backpointers = []
    for _ in range(max_buckets - 1):
        prev_costs, starts = costs.copy(), np.zeros(len(costs), int)
        pending_ranges = [(1, len(lengths), 0, len(lengths) - 1)]
        while pending_ranges:
            min_end, max_end, min_start, max_start = pending_ranges.pop()
            if min_end <= max_end:
                end = (min_end + max_end) // 2
                candidate_starts = slice(min_start, min(max_start, end - 1) + 1)
                candidate_costs = (
                    prev_costs[candidate_starts]
                    + (prefix_counts[end] - prefix_counts[candidate_starts])
                    * lengths[end - 1]
                )
                costs[end], starts[end] = (
                    candidate_costs.min(),
                    min_start + candidate_costs.argmin(),
                )
                pending_ranges += [
                    (min_end, end - 1, min_start, starts[end]),
                    (end + 1, max_end, starts[end], max_start),
                ]
        backpointers.append(starts)
    ends = accumulate(
        reversed(backpointers), lambda end, starts: starts[end], initial=len(lengths)
    )
    return sorted(lengths[end - 1] for end in ends if end)


def plan_batches(
    docs: DataFrame, tokenizer: Tokenizer, packing: Packing = Packing()
) -> DataFrame:
    """Return `doc_id`, `piece`, `n_tokens`, `bucket`, `padded_length`, `batch_id` and `batch_row` per sequence.

    Texts are split without truncation into chunks of up to `max_length` tokens, indexed from 0 by
    `piece`. Null and empty texts produce no sequences. Batches have consecutive ids and are filled in
    a seeded random order; only the last batch of each bucket can be partial. Duplicate rows and null
    ids are packed normally, other columns are ignored, and empty input produces an empty plan.
    """
    return _materialize_batch_plan(docs, tokenizer, packing).drop("key")


def build_token_batches(
    docs: DataFrame, tokenizer: Tokenizer, pad_id: int, packing: Packing = Packing()
) -> DataFrame:
    """Return one row per batch in `plan_batches`, with `batch_id`, `doc_ids`, `lengths` and padded `tokens`."""
    texts = (
        docs.selectExpr(f"{_KEY} AS key", "text")
        .where("text <> ''")
        .dropDuplicates(["key"])
    )
    chunks_expr = f"transform(sequence(1, size(ids), {packing.max_length}), start -> slice(ids, start, {packing.max_length}))"
    encoded = texts.select("key", tokenizer.token_ids("text").alias("ids"))
    chunks = stored(encoded, "tokens").selectExpr(
        "key", f"posexplode({chunks_expr}) AS (piece, ids)"
    )
    plan = _materialize_batch_plan(docs, tokenizer, packing)
    sequences = with_columns(
        salted_join(
            plan, chunks, ["key", "piece"], "inner", never_null=["key", "piece"]
        ),
        ids=f"concat(ids, array_repeat({pad_id:d}, padded_length - n_tokens))",
    )
    rows_expr = "sort_array(collect_list(struct(batch_row, doc_id, n_tokens, ids)))"
    batches = aggregate(sequences, ["batch_id"], rows=rows_expr)
    return batches.selectExpr(
        "batch_id",
        "rows.doc_id AS doc_ids",
        "rows.n_tokens AS lengths",
        "rows.ids AS tokens",
    )


def _materialize_batch_plan(
    docs: DataFrame, tokenizer: Tokenizer, packing: Packing
) -> DataFrame:
    token_counts = docs.selectExpr(f"{_KEY} AS key", "doc_id", "text")
    token_counts = token_counts.select(
        "key", "doc_id", tokenizer.token_count("text").alias("size")
    )
    token_counts = aggregate(token_counts, token_counts.columns, copy="count(*)")
    return materialize_with_cleanup(
        docs.sparkSession,
        "batch-plan",
        lambda: _build_batch_plan(stored(token_counts, "token-counts"), packing),
    )


def _build_batch_plan(token_counts: DataFrame, packing: Packing) -> DataFrame:
    starts_expr = (
        f"posexplode(sequence(0L, size - 1, {packing.max_length}L)) AS (piece, start)"
    )
    length_expr = f"int(least(size - start, {packing.max_length})) AS n_tokens"
    # Number duplicate rows so they get different random sort keys and do not cluster in one batch.
    copies = replicate_rows(token_counts.where("size > 0"), "copy", "key")
    sequences = copies.selectExpr("*", starts_expr).selectExpr(
        "key",
        "doc_id",
        "piece",
        length_expr,
        f"xxhash64({packing.seed}, key, copy, piece) AS draw",
    )
    # Safe to collect: the histogram has at most `max_length` rows.
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, packing.buckets) or [packing.max_length]

    bucket_counts = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_counts,
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
    )
    rows_per_batch = packing.batch_tokens // np.array(boundaries)
    batch_id_offsets = accumulate(-(-bucket_counts // rows_per_batch), initial=0)

    def lookup_by_bucket(values: Iterable[int]) -> str:
        return f"array({comma_join(f'{value}L' for value in values)})[bucket]"

    bucket_expr = f"size(filter(array({comma_join(map(str, boundaries))}), boundary -> boundary < n_tokens))"
    return with_exclusive_prefix_sum(
        with_columns(sequences, bucket=bucket_expr), "bucket", ["draw"], position="1L"
    ).selectExpr(
        "key",
        "doc_id",
        "piece",
        "n_tokens",
        "bucket",
        f"int({lookup_by_bucket(boundaries)}) AS padded_length",
        f"{lookup_by_bucket(batch_id_offsets)} + position div {lookup_by_bucket(rows_per_batch)} AS batch_id",
        f"int(position % {lookup_by_bucket(rows_per_batch)}) AS batch_row",
    )
