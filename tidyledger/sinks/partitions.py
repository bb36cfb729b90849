"""Partitioned writes that avoid sorting rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tidyledger.functions.months import month_number
from tidyledger.operators.frames import with_columns
from tidyledger.operators.sizing import (
    is_small,
    largest_input_bytes,
    estimate_partition_count,
)
from tidyledger.storage import COMPRESSED_SMALL_FILE_OPTIONS, create_scratch_dir

_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 64
# Months five years apart share a partition, so tasks stay under the open file limit however long the period is.
_MONTH_FOLDERS = 60

_lock = Lock()
_active_writes: Counter[SparkSession] = Counter()


@contextmanager
def open_partitions(rows: DataFrame) -> Iterator[None]:
    """Temporarily enable concurrent writers if `rows` is large, so each task keeps one file open per partition.

    Otherwise Spark sorts and spills each task's rows before writing. It still does so for a task with more than
    `_MAX_OPEN_FILES` partitions. The setting is session-wide: a user's nonzero value is preserved, and our
    override is unset when the last active write finishes.
    """
    spark = rows.sparkSession
    is_large = not is_small(rows)
    with _lock:
        should_override = is_large and (
            spark in _active_writes or spark.conf.get(_CONCURRENT_WRITERS_CONF) == "0"
        )
        if should_override:
            spark.conf.set(_CONCURRENT_WRITERS_CONF, _MAX_OPEN_FILES)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if should_override:
            with _lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(_CONCURRENT_WRITERS_CONF)


def materialize_by_month(rows: DataFrame, purpose: str) -> tuple[DataFrame, DataFrame]:
    """Write `rows` to scratch partitions derived from `month_date`, which takes far fewer bytes than a shuffle.

    Returns two views of the data: a plain scan, and one with each partition directory coalesced into as few
    tasks as its size allows.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, purpose)}/rows"
    keyed_df = with_columns(
        rows, _folder=f"pmod({month_number('month_date')}, {_MONTH_FOLDERS})"
    )
    with open_partitions(keyed_df):
        keyed_df.write.options(**COMPRESSED_SMALL_FILE_OPTIONS).partitionBy(
            "_folder"
        ).parquet(path)
    stored_df = spark.read.schema(keyed_df.schema).parquet(path)
    row_counts = dict(stored_df.groupBy("_folder").count().collect())
    bytes_per_row = largest_input_bytes(stored_df) / max(sum(row_counts.values()), 1)
    partition_dfs = (
        stored_df.where(f"_folder = {partition}").coalesce(
            estimate_partition_count(row_counts[partition] * bytes_per_row)
        )
        for partition in sorted(row_counts.keys() - {None})
    )
    # One input must remain a plain scan, since Spark runs a union of only single-partition inputs as one task.
    coalesced_df = reduce(
        DataFrame.union, partition_dfs, stored_df.where("_folder IS NULL")
    )
    return stored_df.drop("_folder"), coalesced_df.drop("_folder")
