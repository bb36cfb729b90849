"""Represent a set of CSV files as a DataFrame of file parts, regardless of their source."""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidyledger.functions.text import base_name
from tidyledger.operators.frames import comma_join
from tidyledger.operators.sizing import (
    MEBIBYTE,
    PART_BYTES,
    is_small,
    largest_input_bytes,
    estimate_task_count,
)
from tidyledger.schema import ORIGIN_COLUMNS
from tidyledger.sources.csv_syntax import split_on_record_boundaries

PART_SCHEMA = "byte_length bigint, byte_offset bigint, records_before bigint, header binary, content binary"

# Transforms a DataFrame of files into a DataFrame of their parts.
FileSplitter = Callable[[DataFrame], DataFrame]

_BATCH_BYTES = 32 * MEBIBYTE
_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class FileSet:
    """A set of CSV files, each split into parts that can be parsed independently.

    `keys` identify a file. Its parts, concatenated in `byte_offset` order, make up its `byte_length` bytes.
    Each part holds complete records in `content`, the number of preceding records in `records_before` and,
    if that is nonzero, the file's `header`. Parts that only continue an unclosed quote have a null
    `records_before` and are not parsed.
    """

    parts: DataFrame
    keys: tuple[str, ...] = ("path",)

    @classmethod
    def of_rows(cls, files_df: DataFrame, keys: tuple[str, ...] = ("path",)) -> FileSet:
        """Build a `FileSet` from rows that each hold a whole file in `content`. Large files are split for parallelism."""
        metadata_exprs = (
            "bigint(octet_length(content)) AS byte_length",
            "0L AS byte_offset",
            "0L AS records_before",
        )
        whole_files_df = files_df.selectExpr(
            "*", *metadata_exprs, "binary(NULL) AS header"
        )
        schema = whole_files_df.schema.toNullable()
        part_bytes = PART_BYTES.of(files_df.sparkSession)

        def split_files(rows: Iterator[dict]) -> Iterator[dict]:
            return (
                row | part
                for row in rows
                for part in split_on_record_boundaries(
                    io.BytesIO(row["content"]), part_bytes
                )
            )

        return cls(
            split_into_parts(
                whole_files_df,
                keys,
                lambda small_df: small_df,
                lambda large_df: flat_map(large_df, split_files, schema),
            ),
            keys,
        )

    @classmethod
    def of_packed_folder(cls, files_df: DataFrame) -> FileSet:
        """Build a `FileSet` from the CSV files in a folder listing with `path` and `content` columns."""
        return cls.of_rows(files_df.where("endswith(path, '.csv')"))

    def with_parts(self, parts_df: DataFrame) -> FileSet:
        """Return a copy with the same keys and the given parts."""
        return replace(self, parts=parts_df)

    @property
    def full_name(self) -> str:
        """SQL expression for a file's name in messages and manifests: its path, then '!/' and any archive member."""
        return f"concat_ws('!/', {comma_join(key for key in self.keys if key in ORIGIN_COLUMNS)})"

    @property
    def base_name(self) -> str:
        """SQL expression for a file's name without its directory."""
        return base_name(
            "coalesce(member_path, path)" if "member_path" in self.keys else "path"
        )


def split_into_parts(
    files_df: DataFrame,
    keys: Sequence[str],
    split_small: FileSplitter,
    split_large: FileSplitter,
) -> DataFrame:
    """Split the files in `content` into parts. Only parts of large files are shuffled, to parallelize parsing."""
    if is_small(files_df):
        return split_small(files_df)
    spark = files_df.sparkSession
    is_large_file = f"nvl(octet_length(content), 0) > {PART_BYTES.of(spark)}"
    num_partitions = estimate_task_count(spark, largest_input_bytes(files_df))
    repartitioned_df = split_large(files_df.where(is_large_file)).repartition(
        num_partitions, *keys, "byte_offset"
    )
    return split_small(files_df.where(f"NOT {is_large_file}")).union(repartitioned_df)


def flat_map(
    rows: DataFrame,
    expand: Callable[[Iterator[dict]], Iterable[dict]],
    schema: StructType,
) -> DataFrame:
    """Apply the file-level function `expand` to each partition's rows, emitting Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for result in expand(row for batch in batches for row in batch.to_pylist()):
            buffer.append(result)
            buffered_bytes += len(result.get("content") or b"")
            if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(map_batches, schema)


def build_output_schema(
    rows: DataFrame, passthrough_columns: Iterable[str], new_columns_ddl: str
) -> StructType:
    """Build a schema from the `passthrough_columns` of `rows`, followed by the columns in `new_columns_ddl`."""
    return StructType(
        [
            *(rows.schema[name] for name in passthrough_columns),
            *StructType.fromDDL(f"struct<{new_columns_ddl}>"),
        ]
    )


def compute_checksums(files: FileSet) -> DataFrame:
    """Return each file's keys and `modified_at`, with the `byte_length` and `sha256` of its stored bytes."""
    file_columns = [*files.keys, "modified_at"]

    def hash_files(parts: Iterator[dict]) -> Iterator[dict]:
        for file_key, file_parts in groupby(parts, itemgetter(*file_columns)):
            hasher, byte_length = hashlib.sha256(), 0
            for part in file_parts:
                hasher.update(part["content"])
                byte_length += len(part["content"])
            yield {
                **dict(zip(file_columns, file_key)),
                "byte_length": byte_length,
                "sha256": hasher.hexdigest(),
            }

    single_part_df = files.parts.where("octet_length(content) = byte_length")
    # SHA-256 is sequential, so the parts of a large file must stream through one task in order.
    multipart_df = files.parts.where("octet_length(content) < byte_length").repartition(
        *files.keys
    )
    multipart_checksums_df = flat_map(
        multipart_df.sortWithinPartitions(*files.keys, "byte_offset"),
        hash_files,
        build_output_schema(
            multipart_df, file_columns, "byte_length bigint, sha256 string"
        ),
    )
    return single_part_df.selectExpr(
        *file_columns, "byte_length", "sha2(content, 256) AS sha256"
    ).union(multipart_checksums_df)
