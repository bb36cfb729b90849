"""Shared storage utilities for small control files and intermediate tables that survive executor loss."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_scoped_scratch_dirs: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)

# For writes that are only considered committed once `_SUCCESS` exists. Cluster config may disable the marker.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# For Parquet tables that store full records.
COMPRESSION_OPTIONS = {"compression": "zstd"}
# A scan task reads at most about 30 files, so capping rows per file bounds rows per task at any compression ratio.
COMPRESSED_SMALL_FILE_OPTIONS = {**COMPRESSION_OPTIONS, "maxRecordsPerFile": "100000"}
_PER_ROW_SIZE_CHECK_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.check.estimate": "false",
}


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves `path` to."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`. Spark's readers also treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file. Return None if it is missing or invalid, e.g. after an interrupted write."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    with closing(filesystem.open(hadoop_path)) as stream:
        content = bytes(stream.readAllBytes())
    try:
        return json.loads(content)
    except ValueError:
        return None


def read_head_and_tail(
    spark: SparkSession, path: str, num_bytes: int
) -> tuple[bytes, bytes]:
    """Return the first and last `num_bytes` bytes of a file. Both are empty if the file is missing."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return b"", b""
    with closing(filesystem.open(hadoop_path)) as stream:
        head = bytes(stream.readNBytes(num_bytes))
        stream.seek(max(filesystem.getFileStatus(hadoop_path).getLen() - num_bytes, 0))
        return head, bytes(stream.readNBytes(num_bytes))


def write_text(spark: SparkSession, path: str, chunks: Iterable[str]) -> None:
    """Write text in chunks, overwriting any existing file."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(filesystem.create(hadoop_path, True)) as stream:
        for chunk in chunks:
            stream.write(chunk.encode())


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    write_text(spark, path, [json.dumps(document, indent=2, ensure_ascii=False)])


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidyledger-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a directory on shared storage that is deleted when the `scratch_scope` or application exits."""
    path = f"{get_checkpoint_dir(spark)}/tidyledger-{purpose}-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    scratch_dirs = _scoped_scratch_dirs.get()
    if scratch_dirs is None:
        filesystem.deleteOnExit(hadoop_path)
    else:
        scratch_dirs.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in this block on exit, so they don't accumulate in long-running jobs."""
    scratch_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for path in scratch_dirs:
            filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
            filesystem.delete(hadoop_path, True)


def create_parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer, with per-row page size checks if `rows` contains binary file content.

    By default Parquet buffers 100 rows before checking their size, which is too many for rows this large.
    """
    has_file_content = ("content", "binary") in rows.dtypes
    return (
        rows.write.options(**_PER_ROW_SIZE_CHECK_OPTIONS)
        if has_file_content
        else rows.write
    )


def materialize(rows: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write `rows` to a scratch Parquet table with `options` and read it back to avoid recomputation.

    Unlike a cache, the table survives executor loss, later passes read only the
    columns they need, and its size is known to downstream steps.
    """
    path = f"{create_scratch_dir(rows.sparkSession, purpose)}/rows"
    create_parquet_writer(rows).options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
