"""Individual cleaning stages and additional checks on the caller-supplied typed table `flat_transactions`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyledger.analytics import anomalies, flats, leases, linkage
from tidyledger.operators.outliers import trim_outliers_iteratively
from tidyledger.plans import stages
from tidyledger.queries.common import (
    DEFAULT_CONFIG,
    resolve_output_dir,
    load_sales,
    load_transactions,
)
from tidyledger.schema import YEARLY_PEER_KEYS
from tidyledger.sinks.batches import BatchTable
from tidyledger.sources.tables import read_table


def keep_highest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's deduplication result: the retained transaction, group size and any rejection reason."""
    return stages.explain_duplicates(
        load_transactions(spark, data_dir), "txn_id"
    ).selectExpr("txn_id", "survivor AS kept_txn_id", "key_rows", "failure_reason")


def transaction_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's peer mean price, resale identifier and hash. Fails on a hash collision."""
    hashed_df = stages.require_distinct_hashes(
        stages.with_hash(stages.with_identifier(load_transactions(spark, data_dir)))
    )
    return hashed_df.selectExpr(
        "txn_id", "peer_mean_price", "resale_identifier", "hashed_resale_identifier"
    )


def peer_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact unit price quartiles, bounds and outlier counts for each year, town and flat type."""
    return anomalies.compute_peer_quartiles(load_sales(spark, data_dir))


def trailing_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unit price outliers against sales of the same town and flat type in the preceding twelve months."""
    return anomalies.flag_against_trailing_months(
        load_sales(spark, data_dir)
    ).selectExpr(
        "txn_id", "price_per_sqm", "peer_count", "q1", "q3", "is_anomalous_price"
    )


def approx_price_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unit price outliers using approximate quartiles per year, town and flat type."""
    return anomalies.flag_by_approx_quartiles(load_sales(spark, data_dir)).selectExpr(
        "txn_id", *YEARLY_PEER_KEYS, "price_per_sqm", "q1", "q3", "is_anomalous_price"
    )


def iterated_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim outliers iteratively, and return the iteration in which each sale was removed, if any."""
    trimmed_df = trim_outliers_iteratively(
        load_sales(spark, data_dir),
        YEARLY_PEER_KEYS,
        "price_per_sqm",
        DEFAULT_CONFIG.anomaly_iqr_multiplier,
    )
    return trimmed_df.selectExpr(
        "txn_id", *YEARLY_PEER_KEYS, "price_per_sqm", "removed_in AS removed_in_round"
    )


def lease_at_sale_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the computed remaining lease in the month of each sale with the value stated in the source."""
    return leases.check_stated_leases(load_transactions(spark, data_dir))


def lease_outlook_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales by town and decades of remaining lease for each parameter set in `run_configs`."""
    return leases.summarize_remaining_leases(
        load_transactions(spark, data_dir), read_table(spark, data_dir, "run_configs")
    )


def block_lease_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose lease year conflicts with the other sales in the same building."""
    return leases.find_lease_conflicts(load_transactions(spark, data_dir))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicates of the same sale that exact-key deduplication misses."""
    return linkage.near_duplicates(load_sales(spark, data_dir))


def street_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each street name to the canonical spelling for its cluster of near-identical names."""
    return linkage.cluster_street_names(load_transactions(spark, data_dir))


def flat_resale_linkage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each transaction a key for its physical flat, with match evidence. Keys persist in `output_dir`."""
    key_registry = BatchTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/flat_keys"
    )
    return flats.register_flats(load_transactions(spark, data_dir), key_registry)
