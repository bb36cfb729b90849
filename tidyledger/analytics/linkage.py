"""Record linkage for street name variants and near-duplicate sales."""

from __future__ import annotations

from string import digits

from pyspark.sql import DataFrame

from tidyledger.analytics.sales import FLAT_PROFILE_KEYS
from tidyledger.operators.components import connected_components
from tidyledger.operators.frames import (
    aggregate,
    aggregate_by_sorting,
    prepend_key_hash,
    comma_join,
    with_columns,
)
from tidyledger.operators.lookup import lookup
from tidyledger.operators.sieve import BloomFilter
from tidyledger.operators.sizing import is_small
from tidyledger.operators.spelling import build_one_edit_edges
from tidyledger.storage import materialize

STREET_KEYS = ("town", "street_name")
_BLOCKING_KEYS = (*FLAT_PROFILE_KEYS, "sale_month", "price_step")


def cluster_street_names(transactions: DataFrame) -> DataFrame:
    """Cluster each town's street names transitively at edit distance 1, using the most frequent as the canonical name.

    Edits involving digits are excluded, so numbered streets are not merged.
    """
    with_street = transactions.where("town <> '' AND street_name <> ''")
    street_counts = materialize(
        aggregate(with_street, STREET_KEYS, row_count="count(*)", node="min(txn_id)"),
        "streets",
    )
    members = _with_component(
        street_counts,
        build_one_edit_edges(
            street_counts, "node", "street_name", ["town"], fixed=digits
        ),
    )
    clusters = aggregate(
        members,
        ["component"],
        canonical_name="min_by(street_name, struct(-row_count, street_name))",
        cluster_size="count(*)",
    )
    return lookup(members, clusters, ["component"]).drop("node", "component")


def near_duplicates(sales: DataFrame) -> DataFrame:
    """Cluster near-duplicates in `get_valid_sales` output: same flat profile, within one month and 1% in price.

    Returns `txn_id`, `cluster_id`, `cluster_size` and `is_kept` for clusters of two or more. Sales in
    the same month and narrow price bucket all match, so they collapse into one node. Within each pair
    of adjacent months, comparing each node with the next cheaper one is enough to find every component.
    """
    bucketed = with_columns(
        _prune_isolated_sales(sales.dropna(subset=FLAT_PROFILE_KEYS)),
        price_step="floor(ln(resale_price) * 128)",
    )
    nodes = aggregate_by_sorting(
        bucketed,
        _BLOCKING_KEYS,
        node="min(txn_id)",
        sales="count(*)",
        cheapest="min(resale_price)",
        dearest="max(resale_price)",
        best_txn_id="min_by(txn_id, struct(-resale_price, txn_id))",
    )
    partition_keys = comma_join(prepend_key_hash(FLAT_PROFILE_KEYS))
    adjacent_months_window = f"OVER (PARTITION BY {partition_keys} ORDER BY sale_month RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING)"
    nodes = materialize(
        with_columns(nodes, company=f"sum(sales) {adjacent_months_window}").where(
            "company > 1"
        ),
        "price-cells",
    )

    month_pairs = nodes.selectExpr(
        "*", "explode(array(sale_month - 1, sale_month)) AS first_month"
    )
    cheaper_node_expr = f"""max(struct(dearest, node)) OVER (PARTITION BY {partition_keys}, first_month
        ORDER BY cheapest, node ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    edges = with_columns(month_pairs, cheaper=cheaper_node_expr).where(
        "100 * (cheapest - cheaper.dearest) <= cheapest"
    )
    members = _with_component(
        nodes, edges.selectExpr("cheaper.node AS left", "node AS right")
    )

    clusters = aggregate(
        members,
        ["component"],
        cluster_id="min(node)",
        cluster_size="sum(sales)",
        kept_txn_id="min_by(best_txn_id, struct(-dearest, best_txn_id))",
    ).where("cluster_size > 1")
    clustered = lookup(
        members.selectExpr(*_BLOCKING_KEYS, "component"),
        clusters,
        ["component"],
        "inner",
    )
    return lookup(bucketed, clustered, _BLOCKING_KEYS, "inner").selectExpr(
        "txn_id", "cluster_id", "cluster_size", "txn_id = kept_txn_id AS is_kept"
    )


def _prune_isolated_sales(sales: DataFrame) -> DataFrame:
    """Use a Bloom filter to drop most sales that cannot cluster because no same-profile sale is within a month."""
    if is_small(sales):
        return sales
    sales = sales.select(*FLAT_PROFILE_KEYS, "sale_month", "txn_id", "resale_price")
    month_pairs = with_columns(
        sales, first_month="explode(array(sale_month - 1, sale_month))"
    )
    bloom_filter = BloomFilter.of_repeats(
        month_pairs, [*FLAT_PROFILE_KEYS, "first_month"]
    )
    backward_matches, unmatched = bloom_filter.split(
        sales, [*FLAT_PROFILE_KEYS, "sale_month - 1"]
    )
    forward_matches, _ = bloom_filter.split(
        unmatched, [*FLAT_PROFILE_KEYS, "sale_month"]
    )
    return materialize(backward_matches.union(forward_matches), "in-company")


def _with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    return with_columns(
        lookup(nodes, connected_components(edges), ["node"]),
        component="nvl(component, node)",
    )
