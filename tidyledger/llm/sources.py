"""Reader for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyledger.sources.tables import get_table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url, html) or `embeddings`."""
    return spark.read.parquet(get_table_path(data_dir, name))
