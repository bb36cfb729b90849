"""Raw zone storage for unmodified source bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyledger.operators.frames import aggregate, with_columns
from tidyledger.operators.lookup import lookup
from tidyledger.operators.sequences import OrderedGroups, RunningAggregate
from tidyledger.schema import ORIGIN_COLUMNS
from tidyledger.sinks.batches import BatchTable
from tidyledger.sources.files import FileSet
from tidyledger.storage import materialize, create_parquet_writer

FETCH_ORDER = ("fetched_at", "download_id")


def write_snapshot(files: FileSet, path: str) -> None:
    """Overwrite the snapshot at `path` with each file's path, modification time and content."""
    create_parquet_writer(files.parts).mode("overwrite").parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> FileSet:
    """Read a snapshot as a `FileSet` that can be verified, restored or reprocessed."""
    parts_df = spark.read.parquet(path)
    return FileSet(
        parts_df,
        tuple(
            name
            for name in ("download_id", *ORIGIN_COLUMNS)
            if name in parts_df.columns
        ),
    )


class VersionedRawZone:
    """An append-only download history with deduplicated, content-addressed storage.

    `contents` stores bytes keyed by SHA-256, and `fetches` maps each download to its checksum.
    Versions are derived from the fetches, so late-arriving downloads are ordered correctly.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.contents = BatchTable(spark, f"{path}/contents")
        self.fetches = BatchTable(spark, f"{path}/fetches")

    def load(self, downloads_df: DataFrame) -> None:
        """Append downloads that have not been loaded yet. Content is written before the fetches that reference it."""
        if self.fetches.batch_ids():
            downloads_df = lookup(
                downloads_df,
                self.fetches.read().selectExpr("download_id"),
                ["download_id"],
                "anti",
            )
        hashed_df = with_columns(
            downloads_df,
            byte_length="bigint(octet_length(content))",
            sha256="sha2(content, 256)",
        )
        fetches_df = materialize(hashed_df.drop("content"), "fetches")
        if self.fetches.batch_ids() and fetches_df.isEmpty():
            return
        # Pick one download per checksum from metadata alone, to avoid ranking rows that carry binary content.
        content_sources_df = aggregate(
            fetches_df.where("sha256 IS NOT NULL"),
            ["sha256"],
            download_id="min(download_id)",
        )
        if self.contents.batch_ids():
            content_sources_df = lookup(
                content_sources_df,
                self.contents.read().selectExpr("sha256"),
                ["sha256"],
                "anti",
            )
        self.contents.append(
            lookup(
                downloads_df, content_sources_df, ["download_id"], "inner"
            ).selectExpr("sha256", "content")
        )
        self.fetches.append(fetches_df)

    def with_content(self, fetches_df: DataFrame) -> DataFrame:
        """Join `fetches_df` to the stored content. Failed fetches have no content and are dropped."""
        return lookup(self.contents.read(), fetches_df, ["sha256"], "inner")

    def versions(self) -> DataFrame:
        """Return one row per run of consecutive identical downloads of a path, with its validity interval."""
        ordered_fetches = OrderedGroups.of(
            self.fetches.read().where("sha256 IS NOT NULL"), ["path"], FETCH_ORDER
        )
        running_count = RunningAggregate("sum", "1")
        version_starts = (
            ordered_fetches.looking_ahead(later=running_count)
            .looking_back(preceding=ordered_fetches.previous("sha256"))
            .where("sha256 IS DISTINCT FROM preceding.sha256")
            .looking_back(earlier_versions=running_count)
            .looking_ahead(
                following=ordered_fetches.next("nvl(later, 0) + 1 AS fetches_left")
            )
        )
        return version_starts.rows.selectExpr(
            "path",
            "int(nvl(earlier_versions, 0) + 1) AS version",
            "download_id",
            "fetched_at AS valid_from",
            "following.fetched_at AS valid_to",
            "nvl(later, 0) + 1 - nvl(following.fetches_left, 0) AS fetch_count",
            "byte_length",
            "sha256",
        )
