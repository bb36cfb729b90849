"""Jobs over unvalidated downloads, each of which should be one CSV file or one ZIP archive.

An invalid download is rejected with a status and never blocks the others.
"""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame

from tidyledger.config import RunConfig, RunExpressions
from tidyledger.functions.text import literals
from tidyledger.operators.frames import aggregate, union_all, with_columns
from tidyledger.operators.lookup import lookup
from tidyledger.operators.sequences import OrderedGroups
from tidyledger.operators.survivorship import best_row_per_key
from tidyledger.plans.audit import audit
from tidyledger.plans.intake import Intake, FileSelection
from tidyledger.plans.manifest import QUALITY_CHECKS, ROW_COUNTS, manifests
from tidyledger.plans.profiles import Profiles
from tidyledger.plans.zones import Zones
from tidyledger.schema import FIELDS, SALE_KEY
from tidyledger.session import run_concurrently
from tidyledger.sinks.raw import FETCH_ORDER, write_snapshot
from tidyledger.sources.archives import unpack_archives
from tidyledger.sources.files import FileSet
from tidyledger.storage import materialize

# In priority order: a download gets the first status that applies to it or to any of its files.
# NOTHING_IN_PERIOD is last because out-of-period files are harmless as long as another file is selected.
_STATUSES = (
    "NOT_FOUND",
    "UNSUPPORTED",
    "BAD_ARCHIVE",
    "UNREADABLE",
    "NO_MONTH_COLUMN",
    "SURPLUS_FIELDS",
    "MISSING_COLUMNS",
    "OK",
    "NOTHING_IN_PERIOD",
)
_DOWNLOAD_KEYS = ("download_id", "path")
_IS_CSV = r"path RLIKE r'(?i)\.csv\z'"
_IS_ZIP = r"path RLIKE r'(?i)\.zip\z'"


class Preflight:
    """Parses downloads once and validates them against a run's input rules."""

    def __init__(self, downloads: DataFrame, config: RunConfig) -> None:
        self._downloads = downloads
        fetched = downloads.where("content IS NOT NULL").selectExpr(
            *_DOWNLOAD_KEYS, "fetched_at AS modified_at", "content"
        )
        members = unpack_archives(fetched.where(_IS_ZIP), _DOWNLOAD_KEYS)
        files = members.with_parts(
            union_all([members.parts, FileSet.of_rows(fetched.where(_IS_CSV)).parts])
        )
        self._intake = Intake(files, config)

    @cached_property
    def statuses(self) -> DataFrame:
        """The `download_id`, `path`, `fetched_at`, `status` and `missing_columns` of every download."""
        download_status = f"""CASE
            WHEN content IS NULL THEN 'NOT_FOUND'
            WHEN {_IS_CSV} OR {_IS_ZIP} THEN 'NOTHING_IN_PERIOD'
            ELSE 'UNSUPPORTED'
        END"""
        validation_results = union_all(
            [
                self._downloads.selectExpr(
                    *_DOWNLOAD_KEYS, "fetched_at", f"{download_status} AS status"
                ),
                self._intake.verdicts.selectExpr(
                    *_DOWNLOAD_KEYS, "status", "missing_columns"
                ),
            ]
        )
        status_order = f"array({literals(_STATUSES)})"
        combined = aggregate(
            validation_results,
            _DOWNLOAD_KEYS,
            fetched_at="max(fetched_at)",
            status=f"element_at({status_order}, int(min(array_position({status_order}, status))))",
            missing_columns="flatten(collect_set(missing_columns) FILTER (WHERE status = 'MISSING_COLUMNS'))",
        )
        missing_columns_expr = "if(status = 'MISSING_COLUMNS', sort_array(array_distinct(missing_columns)), array())"
        return materialize(
            with_columns(combined, missing_columns=missing_columns_expr), "statuses"
        )

    @property
    def good(self) -> DataFrame:
        """The downloads that passed validation."""
        return self.statuses.where("status = 'OK'").selectExpr(
            *_DOWNLOAD_KEYS, "fetched_at"
        )

    def select(self, downloads: DataFrame) -> FileSelection:
        """Return the selected files for `downloads`, a subset of the `good` downloads."""
        download_ids = downloads.selectExpr("download_id")
        return self._intake.select(
            lookup(self._intake.verdicts, download_ids, ["download_id"], "semi")
        )


def get_latest_versions(downloads: DataFrame) -> DataFrame:
    """Return the latest download for each path."""
    return best_row_per_key(
        downloads, ["path"], [f"{name} DESC" for name in FETCH_ORDER]
    )


def profile_runs(downloads: DataFrame, output_dir: str, config: RunConfig) -> DataFrame:
    """Write and return profiles for each valid download and for the combined load of all latest versions.

    They are written to `downloads` and `scheduled`, respectively. The combined load has a null
    `download_id` in the result.
    """
    preflight = Preflight(downloads, config)
    download_profiles = Profiles(
        preflight.select(preflight.good).master, ["download_id"]
    )
    load_profiles = Profiles(
        preflight.select(get_latest_versions(preflight.good)).master
    )
    writes = [
        partial(download_profiles.write, f"{output_dir}/downloads"),
        partial(load_profiles.write, f"{output_dir}/scheduled"),
    ]
    run_concurrently(downloads.sparkSession, writes)
    return union_all(
        [
            download_profiles.as_one_table(),
            load_profiles.as_one_table().where("row_count > 0"),
        ]
    )


def run_per_download(
    downloads: DataFrame, output_dir: str, config: RunConfig
) -> DataFrame:
    """Run the full pipeline on each download independently and return its status, counts and quality checks.

    All runs share one plan, keyed by `download_id`. Each zone is one Parquet dataset whose files are
    sorted by that column, so a filter on it reads a single run, and `manifests` holds one JSON line
    per run. A directory per run and zone would create millions of small files.
    """
    preflight = Preflight(downloads, config)
    selection = preflight.select(preflight.good)
    run_exprs = RunExpressions.of(config).per("download_id")
    zones = Zones(selection.master, run_exprs, reused=True)
    sort_columns = ["download_id", "member_path", "source_row_number"]

    def write_zone(name: str) -> None:
        zones.outputs[name].orderBy(*sort_columns).write.parquet(
            f"{output_dir}/{name}", mode="overwrite"
        )

    metrics, *_ = run_concurrently(
        downloads.sparkSession,
        [
            lambda: materialize(audit(zones, selection.sources), "audit"),
            partial(Profiles(selection.master, run_exprs.run_keys).write, output_dir),
            partial(write_snapshot, selection.files, f"{output_dir}/raw"),
            *(partial(write_zone, name) for name in zones.outputs),
        ],
    )
    manifests(metrics, selection.sources, run_exprs).write.json(
        f"{output_dir}/manifests", mode="overwrite"
    )
    run_summary = metrics.selectExpr(
        "download_id", "source_file_count", *ROW_COUNTS, *QUALITY_CHECKS
    )
    return lookup(
        preflight.statuses.selectExpr("download_id", "status"),
        run_summary,
        ["download_id"],
    )


def count_version_changes(downloads: DataFrame, config: RunConfig) -> DataFrame:
    """Count unchanged, repriced, added and withdrawn records between consecutive valid downloads of each path.

    Versions are compared by record counts instead of a join, so a heavily duplicated record collapses to one row.
    """
    preflight = Preflight(downloads, config)
    versions = OrderedGroups.of(preflight.good, ["path"], FETCH_ORDER)
    adjacent_versions = (
        versions.looking_back(older=versions.previous())
        .looking_ahead(newer=versions.next())
        .rows
    )
    version_pairs = adjacent_versions.selectExpr(
        "download_id",
        """stack(2, download_id, older.download_id, true, newer.download_id, download_id, false)
            AS (newer_id, older_id, is_newer)""",
    ).dropna()
    records = lookup(
        preflight.select(preflight.good).records,
        version_pairs,
        ["download_id"],
        "inner",
    )

    pair_keys = ["newer_id", "older_id", "path"]
    record_counts = aggregate(
        records,
        [*pair_keys, *FIELDS],
        new="count_if(is_newer)",
        old="count_if(NOT is_newer)",
    )
    sale_diffs = aggregate(
        record_counts,
        [*pair_keys, *SALE_KEY],
        same="sum(least(new, old))",
        only_new="sum(greatest(new - old, 0))",
        only_old="sum(greatest(old - new, 0))",
    )
    return aggregate(
        sale_diffs,
        ["newer_id AS download_id", "older_id AS previous_download_id", "path"],
        unchanged="sum(same)",
        repriced="sum(least(only_new, only_old))",
        added="sum(greatest(only_new - only_old, 0))",
        withdrawn="sum(greatest(only_old - only_new, 0))",
    )
