"""Size thresholds for choosing an execution strategy. They never affect results."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

MEBIBYTE = 1 << 20


@dataclass(frozen=True)
class ConfigurableLimit:
    """A limit that can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the effective limit for this session."""
        return int(spark.conf.get(self.setting, str(self.default)))


# A typical scan task reads more than this, so inputs up to this size need no skew handling.
SMALL_INPUT_BYTES = ConfigurableLimit("spark.tidyledger.smallInputBytes", 8 * MEBIBYTE)
# Maximum measured size of a broadcast table.
BROADCAST_BYTES = ConfigurableLimit("spark.tidyledger.broadcastBytes", 64 * MEBIBYTE)
# Groups with more rows than this are treated as skewed and split across tasks.
GROUP_ROWS = ConfigurableLimit("spark.tidyledger.groupRows", 200_000)
# Maximum distinct values per group, or edges per graph, to process in a single task.
GROUP_VALUES = ConfigurableLimit("spark.tidyledger.groupValues", 2_000_000)
# Files and archive members are read in parts of about this size.
PART_BYTES = ConfigurableLimit("spark.tidyledger.partBytes", 16 * MEBIBYTE)
# A zone whose input exceeds this size on disk is written as gzipped CSV.
PLAIN_CSV_BYTES = ConfigurableLimit("spark.tidyledger.plainCsvBytes", 8 * MEBIBYTE)

_STORED_BYTES_PER_TASK = 8 * MEBIBYTE
_TASK_COUNT_SOFT_LIMIT = 20_000
# The size Spark reports for a table without size statistics.
_UNKNOWN_SIZE = 2**63 - 1


def largest_input_bytes(rows: DataFrame) -> int | None:
    """Return the on-disk size of the largest table that `rows` reads, or None if it is unknown.

    Plans with a Python UDF always return None, since the UDF may read files from a listing or unpack archives.
    """
    plan = rows._jdf.queryExecution().analyzed()
    patterns = getattr(
        rows.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    if plan.containsPattern(patterns.PYTHON_UDF()):
        return None
    leaves = plan.collectLeaves()
    size = max(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return size if size < _UNKNOWN_SIZE else None


def is_small(rows: DataFrame) -> bool:
    """Return whether all inputs of `rows` are so small that sampling for skew would cost more than it saves.

    On-disk sizes are compressed, so do not use this to decide on a broadcast.
    """
    max_bytes = SMALL_INPUT_BYTES.of(rows.sparkSession)
    return (
        not rows.isStreaming
        and (size := largest_input_bytes(rows)) is not None
        and size <= max_bytes
    )


def spread(rows: DataFrame, *by: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs have enough splits."""
    return (
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *by)
        if is_small(rows)
        else rows
    )


def estimate_partition_count(stored_bytes: float) -> int:
    """Estimate how many partitions are needed for each one to be sorted in memory."""
    return math.ceil(stored_bytes / _STORED_BYTES_PER_TASK)


def estimate_task_count(spark: SparkSession, stored_bytes: int | None) -> int:
    """Estimate the task count from the input size.

    Above `_TASK_COUNT_SOFT_LIMIT`, task count and task size grow at the same rate.
    """
    if stored_bytes is None:
        task_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    else:
        task_count = estimate_partition_count(stored_bytes)
        task_count = min(task_count, math.isqrt(task_count * _TASK_COUNT_SOFT_LIMIT))
    return max(task_count, spark.sparkContext.defaultParallelism)
