"""DataFrame helpers shared by the corpus operators.

Most operators work on a narrow projection of the documents and shuffle the text only once, at the end.
Ids may be null or duplicated, so projected rows identify their document by a content-based `row_key`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidyledger.operators.frames import row_hash, unique_column_name, with_columns
from tidyledger.operators.lookup import salted_join
from tidyledger.operators.sequences import OrderedGroups, RunningAggregate
from tidyledger.operators.sizing import GROUP_ROWS
from tidyledger.storage import materialize, create_scratch_dir, scratch_scope

KEY_TYPE = "struct<high bigint, low bigint>"

# Clean up shuffle files as soon as their action finishes, and send text to Python in small Arrow batches.
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_COPIES_PER_ARRAY = 65_536


def row_key(*columns: str) -> str:
    """Return SQL for a non-null 128-bit hash key over `columns`."""
    # Cast to the type of a materialized key. A cast inside a join would hide that its output is partitioned by key.
    return f"CAST(struct({row_hash(columns, 1)}, {row_hash(columns, 2)}) AS {KEY_TYPE})"


@contextmanager
def lean_execution(spark: SparkSession) -> Iterator[None]:
    """Apply `_LOW_FOOTPRINT_CONF` to actions in the block, and restore the original session config on exit."""
    original_conf = {name: spark.conf.get(name) for name in _LOW_FOOTPRINT_CONF}
    try:
        for name, value in _LOW_FOOTPRINT_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to shared storage and read it back, so the result survives executor loss."""
    with lean_execution(df.sparkSession):
        return materialize(df, label)


def materialize_with_cleanup(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and clean up the intermediate tables it created."""
    path = f"{create_scratch_dir(spark, label)}/rows"
    with scratch_scope(spark), lean_execution(spark):
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def left_join_by_key(
    docs: DataFrame, key_expr: str, results_df: DataFrame
) -> DataFrame:
    """Left join `docs` to `results_df`, matching `key_expr` to the `key` column of `results_df`.

    The added columns are null for unmatched rows and must not already exist in `docs`.
    """
    # Compute the join key as a column before the shuffle, so the text is shuffled only if the caller reads it.
    key_col = unique_column_name("_key", docs, results_df)
    return salted_join(
        docs.withColumn(key_col, expr(key_expr)),
        results_df,
        ["key"],
        "left",
        [key_col],
        ["key"],
    ).drop(key_col)


def select_by_key(docs: DataFrame, key_expr: str, selected_df: DataFrame) -> DataFrame:
    """Inner join `docs` to `selected_df`, matching `key_expr` to its `key` column, and keep one row per key.

    `selected_df` must have one row per key. Its other columns replace any of the same name in `docs`.
    """
    key_col = unique_column_name("_key", docs, selected_df)
    keyed_df = docs.withColumn(key_col, expr(key_expr)).drop(
        *set(selected_df.columns) - {"key"}
    )
    return (
        salted_join(keyed_df, selected_df, ["key"], "inner", [key_col], ["key"])
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def replicate_rows(
    df: DataFrame, count_col: str, key_expr: str, counts_df: DataFrame | None = None
) -> DataFrame:
    """Replicate each row by the positive count in `count_col`, replacing that column with a 0-based copy index.

    If any row has too many copies for one task, chunks of copies are repartitioned, with `key_expr` identifying
    the row. If `df` is expensive to compute, pass the materialized source of `count_col` as `counts_df`.
    """
    spark = df.sparkSession
    offset_col = unique_column_name("_first_copy", df)
    chunk_size = min(GROUP_ROWS.of(spark), _COPIES_PER_ARRAY)
    chunks = with_columns(
        df, **{offset_col: f"explode(sequence(0L, {count_col} - 1, {chunk_size}L))"}
    )
    if (
        (df if counts_df is None else counts_df)
        .where(f"{count_col} > {chunk_size}")
        .count()
    ):
        chunks = chunks.repartition(task_count(spark), expr(key_expr), offset_col)
    copy_index_expr = f"explode(sequence({offset_col}, least({offset_col} + {chunk_size}, {count_col}) - 1))"
    return with_columns(chunks, **{count_col: copy_index_expr}).drop(offset_col)


def with_exclusive_prefix_sum(
    df: DataFrame, group_col: str, order: Sequence[str], **values: str
) -> DataFrame:
    """Add the sum of each of `values` over the preceding rows with the same `group_col`, or 0 for the first row.

    Rows are split into equal-sized ranges that exchange only their totals, so groups can be arbitrarily
    large. The order of rows that tie on `order` is nondeterministic.
    """
    indexed_df = stored(
        with_columns(df, _serial="monotonically_increasing_id()"), "unordered"
    )
    with lean_execution(df.sparkSession):
        groups = OrderedGroups.sliced(indexed_df, [group_col], [*order, "_serial"])
        prefix_sums = groups.looking_back(
            **{name: RunningAggregate("sum", value) for name, value in values.items()}
        )
    return with_columns(
        prefix_sums.rows.drop("_serial"),
        **{name: f"coalesce({name}, 0)" for name in values},
    )


def with_position(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `position`, the global 0-based row number when sorted ascending by `order`."""
    return with_exclusive_prefix_sum(
        with_columns(df, _all="0"), "_all", order, position="1L"
    ).drop("_all")


def task_count(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound stages, which Spark must not coalesce based on data size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
