"""Publish a run's zones only if they pass the audit's hash collision check."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidyledger.config import RunConfig
from tidyledger.functions.identifiers import packed_hash
from tidyledger.operators.frames import aggregate, merge_on_keys
from tidyledger.plans import stages
from tidyledger.plans.manifest import read_summary, withdraw_manifest, write_manifest
from tidyledger.plans.run import Run, checked_audit
from tidyledger.plans.zones import Zones
from tidyledger.sinks.catalog import PUBLISHED_ZONES, ZoneCatalog
from tidyledger.storage import scratch_scope

# The fields returned by `try_release`, followed by those returned by `get_published_state`.
RELEASE_REPORT_SCHEMA = """release_id int, status string, distinct_identifiers bigint, distinct_hashes bigint,
    live_release_id int, live_cleaned bigint, live_failed bigint, live_transformed bigint, live_hashed bigint,
    live_distinct_hashes bigint"""


def publish_release(
    zones: Zones,
    sources: DataFrame,
    catalog: ZoneCatalog,
    output_dir: str,
    config: RunConfig,
    **labels: object,
) -> Run:
    """Audit the zones, replace the published tables and write the manifest, which also records `labels`.

    A hash collision raises before the tables or the manifest are modified.
    """
    result = checked_audit(zones, sources, config)
    withdraw_manifest(catalog.spark, output_dir)
    catalog.publish(zones.outputs)
    write_manifest(output_dir, labels | result.summary, sources)
    return result


def try_release(
    release_id: int,
    records: DataFrame,
    catalog: ZoneCatalog,
    output_dir: str,
    config: RunConfig,
    hash_fn: stages.HashFunction | None = None,
) -> dict:
    """Run the job on `records` and publish it. Report an empty period or hash collision as `status` without raising."""

    def build_result(status: str, identifier_count: int, hash_count: int) -> dict:
        counts = {
            "distinct_identifiers": identifier_count,
            "distinct_hashes": hash_count,
        }
        return {"release_id": release_id, "status": status, **counts}

    with scratch_scope(catalog.spark):
        sources = stages.select_sources(records, config, reused=True)
        if sources.table.isEmpty():
            return build_result("NOTHING_IN_PERIOD", 0, 0)
        zones = Zones(
            stages.build_staging_master(records, config, sources),
            config,
            by_month=True,
            hash_of=hash_fn,
        )
        try:
            metrics = publish_release(
                zones, sources.table, catalog, output_dir, config, release_id=release_id
            ).figures.first()
        except stages.HashCollisionError as collision:
            return build_result(
                "HASH_COLLISION", collision.identifiers, collision.hashes
            )
    return build_result(
        "PUBLISHED", metrics.distinct_identifiers, metrics.distinct_hashes
    )


def get_published_state(catalog: ZoneCatalog, output_dir: str) -> dict:
    """Return the published release ID, row counts and distinct hash count, or an empty dict if nothing is published."""
    summary = read_summary(catalog.spark, output_dir)
    if summary is None:
        return {}
    catalog.register()
    counts = [
        aggregate(catalog.table(zone), [], **{f"live_{zone}": "count(*)"})
        for zone in PUBLISHED_ZONES
    ]
    digest = packed_hash("hashed_resale_identifier")
    hash_count = aggregate(
        catalog.table("hashed"), [], live_distinct_hashes=f"count(DISTINCT {digest})"
    )
    return {
        "live_release_id": summary.get("release_id"),
        **merge_on_keys([*counts, hash_count]).first().asDict(),
    }
