"""Recurring scheduled load from downloads to published tables.

<output>/raw/                   every fetched version, unchanged
<output>/statuses/              validation status of each download, per period
<output>/refused/               rejected downloads, as CSV
<output>/profiling/             column profile and four distributions of the unvalidated master
<output>/run_manifest.json      written last
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidyledger.config import RunConfig
from tidyledger.operators.frames import checksum, union_all, with_columns
from tidyledger.operators.lookup import lookup
from tidyledger.plans.downloads import Preflight, get_latest_versions
from tidyledger.plans.intake import NothingSelectedError
from tidyledger.plans.manifest import configuration_of, read_summary
from tidyledger.plans.profiles import Profiles
from tidyledger.plans.release import publish_release
from tidyledger.plans.zones import Zones
from tidyledger.sinks.batches import BatchTable
from tidyledger.sinks.catalog import ZoneCatalog
from tidyledger.sinks.csv import write_csv
from tidyledger.sinks.raw import VersionedRawZone
from tidyledger.storage import materialize


def run_scheduled_load(
    downloads: DataFrame, output_dir: str, catalog: ZoneCatalog, config: RunConfig
) -> bool:
    """Store new downloads, then publish zones from each path's latest valid version. Return whether it published.

    Processing reads from the raw zone, so it starts only after the downloads are persisted and
    includes versions from earlier loads. Every step appends only missing data or overwrites its
    whole output, so retries are idempotent. If the tables were already built from the same versions
    and configuration, no earlier download is parsed and no table is written.
    """
    spark = downloads.sparkSession
    raw = VersionedRawZone(spark, f"{output_dir}/raw")
    raw.load(downloads)
    statuses = BatchTable(
        spark, f"{output_dir}/statuses/{config.start_month}_{config.end_month}"
    )
    unvalidated = (
        _exclude_downloads(raw.fetches.read(), statuses.read())
        if statuses.batch_ids()
        else raw.fetches.read()
    )
    preflight = None
    if not statuses.batch_ids() or not unvalidated.isEmpty():
        preflight = _build_preflight(raw, unvalidated, config)
        statuses.append(preflight.statuses)
    rejected = statuses.read().where("status <> 'OK'")
    write_csv(
        with_columns(rejected, missing_columns="array_join(missing_columns, ', ')"),
        f"{output_dir}/refused",
    )

    latest_valid = get_latest_versions(statuses.read().where("status = 'OK'")).select(
        "download_id"
    )
    latest_valid = materialize(
        lookup(raw.fetches.read(), latest_valid, ["download_id"], "semi"), "chosen"
    )
    if latest_valid.isEmpty():
        raise NothingSelectedError
    source_checksum = checksum(latest_valid.select("path", "sha256"))
    manifest = read_summary(spark, output_dir) or {}
    if (manifest.get("source_versions"), manifest.get("configuration")) == (
        source_checksum,
        configuration_of(config),
    ):
        catalog.register()
        return False

    if (
        preflight is None
        or not _exclude_downloads(latest_valid, preflight.statuses).isEmpty()
    ):
        preflight = _build_preflight(raw, latest_valid, config)
    selection = preflight.select(latest_valid)
    Profiles(selection.master).write(output_dir)
    zones = Zones(selection.master, config, by_month=True)
    publish_release(
        zones,
        selection.sources,
        catalog,
        output_dir,
        config,
        source_versions=source_checksum,
    )
    return True


def _build_preflight(
    raw: VersionedRawZone, fetches: DataFrame, config: RunConfig
) -> Preflight:
    return Preflight(
        union_all([raw.with_content(fetches), fetches.where("sha256 IS NULL")]), config
    )


def _exclude_downloads(downloads: DataFrame, excluded: DataFrame) -> DataFrame:
    return lookup(
        downloads, excluded.selectExpr("download_id"), ["download_id"], "anti"
    )
