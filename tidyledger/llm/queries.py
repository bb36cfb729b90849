"""Queries that run each corpus operator on a full table in a data directory, given `(spark, data_dir)`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tidyledger.llm.language import LanguageModel
from tidyledger.llm.mixing import assign_cyclic_weights, plan_mix
from tidyledger.llm.near_duplicates import group_near_duplicates
from tidyledger.llm.packing import plan_batches
from tidyledger.llm.pii import CORE_RECOGNIZERS, detect_pii
from tidyledger.llm.quality import (
    fails_quality_checks,
    remove_boilerplate,
    text_metrics,
)
from tidyledger.llm.search import quantize, top_inner_products
from tidyledger.llm.secret_scan import CORE_RULES, SecretLedger
from tidyledger.llm.sharding import ShardTable
from tidyledger.llm.sources import read_corpus_table
from tidyledger.llm.spans import format_spans, filter_by_kind
from tidyledger.llm.tables import stored
from tidyledger.llm.tokens import Tokenizer
from tidyledger.llm.warc import read_archives, with_originals, write_archives
from tidyledger.operators.frames import with_columns
from tidyledger.storage import create_scratch_dir

# Weights assigned to sources in round-robin order.
SOURCE_WEIGHTS = (1, 2, 3)
NUM_SHARDS = 64
NUM_NEIGHBOURS = 20
VECTOR_SCALE = 64

_IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"
_IS_QUERY = "vec_id % 20 = 0"


def line_frequency_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the length, diversity and boilerplate checks."""
    docs = with_columns(
        read_corpus_table(spark, data_dir), measures=text_metrics("text")
    )
    return remove_boilerplate(docs).selectExpr(
        "doc_id",
        "measures.*",
        f"{fails_quality_checks('measures')} AS base_failed",
        f"NOT ({fails_quality_checks('measures')} OR depleted) AS kept",
        "n_removed_lines",
        "depleted",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document."""
    pii_df = detect_pii(read_corpus_table(spark, data_dir))
    return _build_span_report(
        pii_df, "personal_spans", [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each token sequence in the corpus to a length bucket and a batch."""
    return plan_batches(read_corpus_table(spark, data_dir), Tokenizer.from_file())


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each page's record metadata."""
    path = f"{output_dir or create_scratch_dir(spark, 'output')}/archives"
    write_archives(read_corpus_table(spark, data_dir, "pages"), path, datetime.now(UTC))
    is_page = "if(fault IS NULL, record_type <> 'warcinfo', raise_error(concat(archive, ': ', fault)))"
    records = with_columns(
        read_archives(spark, path).where(is_page),
        bytes="bigint(octet_length(payload))",
        digest="sha1(payload)",
    )
    records = records.select(
        "page_id",
        "record_id",
        "record_type",
        "refers_to",
        "segments",
        "bytes",
        "digest",
    )
    return with_originals(
        stored(records, "records"), ["page_id", "bytes", "digest"]
    ).selectExpr(
        "page_id",
        "coalesce(bytes, original.bytes) AS payload_bytes",
        "coalesce(digest, original.digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "segments",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The quarter marked `held_out` is excluded from training."""
    docs = read_corpus_table(spark, data_dir)
    predictions = LanguageModel.fit(docs.where(f"NOT {_IS_HELD_OUT}")).predict(docs)
    return predictions.selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "lang_pred", "score", "bits_per_byte"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates, and flag the document to keep in each group."""
    return group_near_duplicates(read_corpus_table(spark, data_dir))


def shard_placement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to shards, read them back, and return each document's slot and shard."""
    path = f"{output_dir or create_scratch_dir(spark, 'output')}/shards"
    sharded_df = ShardTable.build(range(NUM_SHARDS)).write(
        read_corpus_table(spark, data_dir), path
    )
    return sharded_df.select("doc_id", "slot", "shard")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of sources."""
    docs = read_corpus_table(spark, data_dir)
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def secret_spans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the credential spans in each document. Later calls with the same `output_dir` scan only new texts."""
    ledger = SecretLedger(
        spark, f"{output_dir or create_scratch_dir(spark, 'output')}/secret_ledger"
    )
    scanned_df = ledger.scan(read_corpus_table(spark, data_dir))
    return _build_span_report(
        scanned_df, "secret_spans", [rule.kind for rule in CORE_RULES]
    )


def inner_product_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top neighbours of every twentieth embedding by quantized inner product, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.selectExpr(
        "vec_id", f"{quantize('embedding', VECTOR_SCALE)} AS vector"
    )
    return top_inner_products(
        vectors.where(_IS_QUERY), vectors, NUM_NEIGHBOURS, skip_own_id=True
    )


def _build_span_report(
    found: DataFrame, spans: str, core_kinds: Sequence[str]
) -> DataFrame:
    """List all spans, with counts and a digest limited to `core_kinds` so they stay stable as rules are added."""
    return found.selectExpr(
        "doc_id",
        *(
            f"bigint(size({filter_by_kind(spans, [kind])})) AS n_{kind}"
            for kind in core_kinds
        ),
        f"sha2({format_spans(filter_by_kind(spans, core_kinds))}, 256) AS base_sha256",
        f"{format_spans(spans)} AS spans",
    )
