"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve their input columns, regardless of column names. Texts are never
truncated, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidyledger.llm.language import LanguageModel
from tidyledger.llm.mixing import assign_cyclic_weights, mix_sources
from tidyledger.llm.near_duplicates import drop_near_duplicates
from tidyledger.llm.packing import plan_batches
from tidyledger.llm.pii import redact_pii
from tidyledger.llm.queries import SOURCE_WEIGHTS
from tidyledger.llm.sources import read_corpus_table
from tidyledger.llm.tables import materialize_with_cleanup
from tidyledger.llm.tokens import Tokenizer
from tidyledger.operators.frames import with_columns


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and drop documents it cannot confidently classify.

    Texts that are null, contain no letters or tie between languages are dropped. Duplicate rows and
    rows with a null `lang` are classified like any other. If no labelled text contains a letter,
    there is no training data and all rows are kept.
    """
    model = LanguageModel.fit(docs)
    return model.keep_identified(docs) if model.trees else docs


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null ids sort last. Exactly one row per group is kept, even if rows are identical or tie on id.
    Texts that are null or contain no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute `n_chars`.

    All rows are kept, including duplicates. Null and empty texts are unchanged, with `n_chars` of null and 0.
    """
    return with_columns(redact_pii(docs), n_chars="bigint(length(text))")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights. Copies keep the original document id.

    A null source is treated as its own source, and texts without words are never sampled. Duplicate rows
    are sampled separately, and documents of equal size are ordered by a hash, so reruns are deterministic.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each token sequence to a bucket and a batch.

    Long texts are split into several sequences; null or empty texts produce none. Duplicate rows and rows
    with null ids are packed like any other, and the order within each bucket is determined by a seed.
    """
    return plan_batches(docs, Tokenizer.from_file())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, name, partial(stage, spark, docs, sf_dir)
        )
    return docs
