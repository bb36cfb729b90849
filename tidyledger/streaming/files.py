"""Streaming ingestion of CSV files into staging."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidyledger.config import RunConfig
from tidyledger.functions.text import literal
from tidyledger.plans.intake import Intake
from tidyledger.session import run_concurrently
from tidyledger.sinks.batches import BatchTable
from tidyledger.sources.files import FileSet
from tidyledger.sources.folders import open_listed_files
from tidyledger.sources.tables import BYTES_PER_MICRO_BATCH
from tidyledger.storage import materialize, qualify_path
from tidyledger.streaming.job import StreamJob


def stream_file_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Stream the `folder`, relative `path`, `modified_at` and `byte_length` of CSV files landing in a directory.

    File content is not included in the stream, so files can be of any size.
    """
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(
            recursiveFileLookup=True,
            pathGlobFilter="*.csv",
            maxBytesPerTrigger=BYTES_PER_MICRO_BATCH,
        )
        # By default Spark ignores files more than a week older than the newest file it has seen.
        .option("maxFileAge", "36500d")
        .load(path)
    )
    return files_df.selectExpr(
        f"{literal(path)} AS folder",
        f"substr(path, {len(qualify_path(spark, path)) + 2}) AS path",
        "modificationTime AS modified_at",
        "length AS byte_length",
    )


class FileIngestJob(StreamJob):
    """Validate each incoming file independently. Valid files go to `raw` and `staging`, invalid ones to `refused`."""

    def __init__(self, spark: SparkSession, path: str, config: RunConfig) -> None:
        super().__init__(spark, path)
        self.config = config
        self.raw = BatchTable(spark, f"{path}/raw")
        self.staging = BatchTable(spark, f"{path}/staging")
        self.refused = BatchTable(spark, f"{path}/refused")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        intake = Intake(_get_batch_files(batch_df), self.config)
        rejected_df = intake.verdicts.where("status <> 'OK'").selectExpr(
            "path", "status", "problem"
        )
        outputs = {
            self.raw: intake.accepted.files.parts,
            self.staging: intake.accepted.master,
            self.refused: rejected_df,
        }
        run_concurrently(
            self.spark,
            [partial(table.write, batch_id, df) for table, df in outputs.items()],
        )


def _get_batch_files(batch_df: DataFrame) -> FileSet:
    """Build a `FileSet` from a micro-batch of either file content or `stream_file_metadata` rows."""
    if "content" in batch_df.columns:
        return FileSet.of_packed_folder(batch_df)
    listing = materialize(batch_df, "listing")
    return open_listed_files(listing.first().folder, listing.drop("folder"))
