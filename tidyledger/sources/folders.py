"""Read input from a directory of CSV files or ZIP archives, a single such file, or a packed folder.

Spark's CSV source binds columns by position, has no record numbers, and cannot split a file whose
quoted fields may contain line breaks. Instead, tasks read byte ranges here and `csv_scan` parses
them. Large files take two parallel passes: the first finds record boundaries in each range, and
the second reads from one boundary to the next.
"""

from __future__ import annotations

import io
import math
import posixpath
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidyledger.operators.frames import aggregate, with_columns
from tidyledger.operators.sizing import PART_BYTES
from tidyledger.schema import ORIGIN_COLUMNS
from tidyledger.sources.archives import read_member_parts, unpack_archives
from tidyledger.sources.csv_syntax import (
    count_records,
    match_first_record,
    split_on_record_boundaries,
)
from tidyledger.sources.files import PART_SCHEMA, FileSet, flat_map, build_output_schema
from tidyledger.sources.tables import SCHEMAS
from tidyledger.storage import exists, materialize, qualify_path

_LISTING_SCHEMA = "path string, modified_at timestamp, byte_length bigint"
_PARTS_PER_TASK = 4
_LISTING_TASKS_PER_CORE = 4
_TYPICAL_COMPRESSION_RATIO = 4
# Estimated cost of opening a file, expressed as the bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 256 << 10


@dataclass(frozen=True)
class Folder:
    """A directory on shared storage that tasks can read and write."""

    filesystem: FileSystem
    root: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Folder:
        """Resolve `path` to a `Folder` using Spark's Hadoop configuration."""
        uri = quote(qualify_path(spark, path), safe="/:@").replace("s3a://", "s3://", 1)
        return cls(*FileSystem.from_uri(uri))

    def open(self, path: str) -> io.BufferedReader:
        """Open a seekable stream for `path`, relative to the root."""
        return io.BufferedReader(
            self.filesystem.open_input_file(posixpath.join(self.root, path))
        )

    def describe(self, info: FileInfo) -> dict:
        """Convert file metadata to a listing row."""
        return {
            "path": posixpath.relpath(info.path, self.root),
            "modified_at": info.mtime,
            "byte_length": info.size,
        }


def open_input(spark: SparkSession, path: str) -> FileSet:
    """Open the CSV files at `path`.

    Directories are searched recursively for files ending in '.csv'. For a single '.csv' or '.zip'
    file, the extension is case-insensitive. A path ending in '.parquet' is a packed folder: a table
    of `path`, `modified_at` and `content`, the preferred way to store many small files on a cluster.
    """
    path = _require_existing_path(spark, path)
    if path.endswith(".parquet"):
        return FileSet.of_packed_folder(
            spark.read.schema(SCHEMAS["source_files"]).parquet(path)
        )

    folder = Folder.at(spark, path)
    info = folder.filesystem.get_file_info(folder.root)
    if info.type == FileType.Directory:
        listing = _list_files(spark, folder, lambda name: name.endswith(".csv"))
        if listing.isEmpty():
            raise FileNotFoundError(f"The folder {path} holds no CSV file")
        return _read_files(folder, listing)

    reader = {".csv": _read_files, ".zip": _read_archives}.get(
        posixpath.splitext(path)[1].lower()
    )
    if reader is None:
        raise ValueError(f"{path} is neither a folder, a CSV file nor a ZIP archive")
    parent = Folder(folder.filesystem, posixpath.dirname(folder.root))
    return reader(
        parent,
        spark.createDataFrame(
            pa.Table.from_pylist([parent.describe(info)]), _LISTING_SCHEMA
        ),
    )


def open_archives(spark: SparkSession, path: str) -> FileSet:
    """Open the CSV members of the ZIP archives at `path`.

    Directories are searched recursively for files ending in '.zip' (case-insensitive). In a packed
    folder, every row is treated as an archive regardless of its name.
    """
    path = _require_existing_path(spark, path)
    if path.endswith(".parquet"):
        return unpack_archives(
            spark.read.schema(SCHEMAS["source_archives"]).parquet(path)
        )

    folder = Folder.at(spark, path)
    if folder.filesystem.get_file_info(folder.root).type != FileType.Directory:
        raise NotADirectoryError(f"{path} is not a folder of archives")
    listing = _list_files(spark, folder, lambda name: name.lower().endswith(".zip"))
    if listing.isEmpty():
        raise FileNotFoundError(f"The folder {path} holds no ZIP archive")
    return _read_archives(folder, listing)


def _require_existing_path(spark: SparkSession, path: str) -> str:
    path = path.rstrip("/")
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no input at {path}")
    return path


def _list_files(
    spark: SparkSession, folder: Folder, path_filter: Callable[[str], bool]
) -> DataFrame:
    """List the top level in one task, then its subdirectories in parallel.

    No entry is listed twice or collected to the driver.
    """
    schema = StructType.fromDDL(f"{_LISTING_SCHEMA}, is_folder boolean")

    def list_entries(recursive: bool, subfolders: Iterator[dict]) -> Iterator[dict]:
        for subfolder in subfolders:
            root = (
                posixpath.join(folder.root, subfolder["path"])
                if subfolder["path"]
                else folder.root
            )
            for info in folder.filesystem.get_file_info(
                FileSelector(root, recursive=recursive)
            ):
                if (
                    path_filter(info.path)
                    if info.is_file
                    else info.type == FileType.Directory and not recursive
                ):
                    yield folder.describe(info) | {"is_folder": not info.is_file}

    root_df = spark.range(1, numPartitions=1).selectExpr("'' AS path")
    top_level_df = materialize(
        flat_map(root_df, partial(list_entries, False), schema), "listing"
    )
    listing = top_level_df.where("NOT is_folder")
    subdirs_df = top_level_df.where("is_folder").select("path")
    if count := subdirs_df.count():
        subdirs_df = subdirs_df.repartition(
            min(count, _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
        )
        listing = listing.union(
            materialize(
                flat_map(subdirs_df, partial(list_entries, True), schema), "listing"
            )
        )
    return listing.drop("is_folder")


def open_listed_files(path: str, listing: DataFrame) -> FileSet:
    """Open CSV files under `path` from a `listing` of relative `path`, `modified_at` and `byte_length`."""
    return _read_files(Folder.at(listing.sparkSession, path), listing)


def _task_count(listing: DataFrame) -> int:
    spark = listing.sparkSession
    total_cost_bytes = (
        aggregate(listing, [], work=f"sum(byte_length + {_FILE_OPEN_COST_BYTES})")
        .first()
        .work
    )
    task_bytes = _PARTS_PER_TASK * max(PART_BYTES.of(spark), _FILE_OPEN_COST_BYTES)
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_cost_bytes / task_bytes)
    )


def _read_archives(folder: Folder, listing: DataFrame) -> FileSet:
    """Split each archive's members across tasks for extraction, then repartition the resulting parts."""
    part_bytes = PART_BYTES.of(listing.sparkSession)
    num_tasks = _task_count(listing)

    def extract_members(shards: Iterator[dict]) -> Iterator[dict]:
        for row in shards:
            with folder.open(row["path"]) as source:
                for part in read_member_parts(
                    source, part_bytes, slice(row["share"], None, row["shares"])
                ):
                    yield row | part

    shards_df = with_columns(listing, shares=f"byte_length div {part_bytes} + 1")
    shards_df = shards_df.selectExpr("*", "explode(sequence(0, shares - 1)) AS share")
    schema = build_output_schema(
        listing, ["path", "modified_at"], f"member_path string, {PART_SCHEMA}"
    )
    parts_df = flat_map(
        shards_df.repartition(num_tasks, "path", "share"), extract_members, schema
    )
    return FileSet(
        parts_df.repartition(
            num_tasks * _TYPICAL_COMPRESSION_RATIO, *ORIGIN_COLUMNS, "byte_offset"
        ),
        ORIGIN_COLUMNS,
    )


def _read_files(folder: Folder, listing: DataFrame) -> FileSet:
    part_bytes = PART_BYTES.of(listing.sparkSession)
    num_tasks = _task_count(listing)
    extents = listing.where(f"byte_length <= {part_bytes}").selectExpr(
        "*", "0L AS byte_offset", "byte_length AS stop", "0L AS records_before"
    )
    large_files_df = listing.where(f"byte_length > {part_bytes}")
    if not large_files_df.isEmpty():
        extents = extents.unionByName(
            materialize(
                _compute_record_extents(folder, large_files_df, part_bytes, num_tasks),
                "extents",
            )
        )
    schema = build_output_schema(listing, ["path", "modified_at"], PART_SCHEMA)
    parts_df = flat_map(
        extents.repartition(num_tasks, "path", "byte_offset"),
        partial(_read_extents, folder),
        schema,
    )
    return FileSet(parts_df)


def _read_extents(folder: Folder, extents: Iterator[dict]) -> Iterator[dict]:
    for extent in extents:
        with folder.open(extent["path"]) as file:
            header = None
            if extent["records_before"]:
                header = next(
                    part["header"]
                    for part in split_on_record_boundaries(file, 1)
                    if part["records_before"]
                )
            file.seek(extent["byte_offset"])
            yield extent | {
                "header": header,
                "content": file.read(extent["stop"] - extent["byte_offset"]),
            }


def _measure_ranges(
    folder: Folder, size: int, ranges: Iterator[dict]
) -> Iterator[dict]:
    """Scan the lines that begin in each range for both possible initial states: `outside` and `inside` quotes."""
    for row in ranges:
        with folder.open(row["path"]) as file:
            if row["start"]:
                file.seek(row["start"] - 1)
                file.readline()
            line_offset = file.tell()
            lines = file.read(max(row["start"] + size - line_offset, 0))
            if lines and not lines.endswith(b"\n"):
                lines += file.readline()
        record_count, ends_in_quotes = count_records(
            lines if line_offset else lines.removeprefix(BOM_UTF8)
        )
        unquoted_stats = {
            "first": line_offset,
            "records": record_count,
            "ends_inside": int(ends_in_quotes),
        }

        quoted_lines = b'"' + lines
        record_count, ends_in_quotes = count_records(quoted_lines)
        first_record_offset = (
            line_offset + match_first_record(quoted_lines).end() - 1
            if record_count > 1
            else None
        )
        quoted_stats = {
            "first": first_record_offset,
            "records": record_count - 1,
            "ends_inside": int(ends_in_quotes),
        }
        yield row | {"outside": unquoted_stats, "inside": quoted_stats}


def _compute_record_extents(
    folder: Folder, files_df: DataFrame, size: int, num_tasks: int
) -> DataFrame:
    """Compute record-aligned ranges of about `size` bytes. Window functions process only one row per range."""
    ranges_df = files_df.selectExpr(
        "*", f"explode(sequence(0L, byte_length - 1, {size}L)) AS start"
    )
    stats_type = "struct<first bigint, records bigint, ends_inside int>"
    stats_df = flat_map(
        ranges_df.repartition(num_tasks, "path", "start"),
        partial(_measure_ranges, folder, size),
        build_output_schema(
            ranges_df, ranges_df.columns, f"outside {stats_type}, inside {stats_type}"
        ),
    )
    preceding_window = "OVER (PARTITION BY path ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    # Each range preserves the quote state, flips it or resets it to a fixed value. The state at the
    # start of a range is therefore the last reset value, adjusted for any subsequent flips.
    stats_df = with_columns(
        stats_df,
        flips=f"count_if(outside.ends_inside > inside.ends_inside) {preceding_window}",
    )
    reset_state = "if(outside.ends_inside = inside.ends_inside, outside.ends_inside + flips, NULL)"
    starts_in_quotes = (
        f"(coalesce(last({reset_state}, true) {preceding_window}, 0) + flips) % 2 = 1"
    )
    stats_df = with_columns(stats_df, actual=f"if({starts_in_quotes}, inside, outside)")
    # If the file ends inside quotes, ranges after the start of its last record stay separate and are not parsed.
    reverse_window = "OVER (PARTITION BY path ORDER BY start DESC)"
    is_unterminated = f"first(actual.ends_inside) {reverse_window} = 1 AND count(actual.first) {reverse_window} = 0"
    offsets_df = with_columns(stats_df, is_abandoned=is_unterminated).selectExpr(
        *files_df.columns,
        "start",
        "if(is_abandoned, outside.first, actual.first) AS byte_offset",
        f"if(is_abandoned, NULL, nvl(sum(actual.records) {preceding_window}, 0)) AS records_before",
    )
    offsets_df = offsets_df.where("byte_offset IS NOT NULL")
    end_offset = "coalesce(lead(byte_offset) OVER (PARTITION BY path ORDER BY start), byte_length)"
    return (
        with_columns(offsets_df, stop=end_offset)
        .where("byte_offset < stop")
        .drop("start")
    )


def write_files(files: FileSet, path: str) -> None:
    """Write every file byte for byte under `path`. Archive members go in a directory named after their archive."""
    folder = Folder.at(files.parts.sparkSession, path)

    def write_partition(parts: Iterator[dict]) -> Iterator[dict]:
        for name, file_parts in groupby(parts, itemgetter("name")):
            if name.startswith("/") or ".." in name.split("/"):
                raise ValueError(f"{name} would lie outside the target folder")
            target = posixpath.join(folder.root, name)
            folder.filesystem.create_dir(posixpath.dirname(target))
            with folder.filesystem.open_output_stream(target, compression=None) as file:
                for part in file_parts:
                    file.write(part["content"])
            yield {"name": name}

    parts_df = files.parts.selectExpr(
        f"{files.full_name} AS name", "byte_offset", "content"
    )
    sorted_df = parts_df.repartition("name").sortWithinPartitions("name", "byte_offset")
    flat_map(
        sorted_df, write_partition, StructType.fromDDL("name string")
    ).write.format("noop").mode("append").save()
