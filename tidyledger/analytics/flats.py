"""Link sales of the same physical flat over time.

Sales are matched on town, canonical street, block, flat type, area rounded to the square metre and
reconciled storey range, ignoring case and whitespace. Duplicate records of a sale count once.
A flat is assumed to sell at most once a month, so additional sales in that month are assigned to
other flats at the same address. The resale identifier is not used because it has collisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidyledger.analytics.linkage import (
    STREET_KEYS,
    near_duplicates,
    cluster_street_names,
)
from tidyledger.analytics.sales import BUILDING_KEYS, FLAT_PROFILE_KEYS, get_valid_sales
from tidyledger.functions.storeys import highest_floor, lowest_floor
from tidyledger.functions.text import category_value
from tidyledger.operators.frames import (
    aggregate,
    prepend_key_hash,
    comma_join,
    with_columns,
)
from tidyledger.operators.lookup import lookup
from tidyledger.operators.sequences import OrderedGroups, RunningAggregate
from tidyledger.operators.sieve import sparse_lookup
from tidyledger.operators.sizing import spread
from tidyledger.sinks.batches import BatchTable
from tidyledger.storage import materialize

# A stack is the set of flats of the same type and area across the floors of one building.
_STACK_KEYS = (*BUILDING_KEYS, "flat_type", "floor_area_sqm")
_TEXT_COLUMNS = (*BUILDING_KEYS, "flat_type", "storey_range")


def link_flats(transactions: DataFrame) -> DataFrame:
    """Assign each transaction a `sale_id` and the `flat_key` of its most likely flat.

    The key is the flat's lowest `txn_id`. Later sales can connect spellings or storey bands and regroup
    earlier ones; use `register_flats` for keys that are stable across calls. `evidence` is RESOLD,
    SOLD_ONCE, AMBIGUOUS if several flats share the address, or UNLINKABLE if the row lacks the fields
    needed for matching, in which case it gets its own key.
    """
    normalized = _normalize_addresses(transactions)
    duplicates = (
        near_duplicates(normalized)
        .where("txn_id <> cluster_id")
        .selectExpr("txn_id", "cluster_id AS sale_id")
    )
    duplicates = materialize(duplicates, "refilings")
    flats = _assign_flat_keys(sparse_lookup(normalized, duplicates, ["txn_id"], "anti"))

    sale_ids = lookup(transactions.selectExpr("txn_id"), duplicates, ["txn_id"])
    evidence_expr = """CASE
        WHEN flat_key IS NULL THEN 'UNLINKABLE'
        WHEN rivals > 0 THEN 'AMBIGUOUS'
        WHEN flat_sales > 1 THEN 'RESOLD'
        ELSE 'SOLD_ONCE'
    END"""
    return lookup(
        with_columns(sale_ids, sale_id="nvl(sale_id, txn_id)"), flats, ["sale_id"]
    ).selectExpr(
        "txn_id",
        "nvl(flat_key, txn_id) AS flat_key",
        "sale_id",
        "nvl(flat_sales, 1) AS flat_sales",
        f"{evidence_expr} AS evidence",
        "street_name AS canonical_street",
        "storey_range AS floors",
    )


def register_flats(transactions: DataFrame, registry: BatchTable) -> DataFrame:
    """Run `link_flats` with stable keys: a transaction's `flat_key` never changes once stored in `registry`.

    A new transaction gets the oldest key among its linked transactions, or a new key if there is none.
    If later sales show that two keys identify the same flat, rows with the newer key have
    `merged_into` set to the older key. Otherwise `merged_into` is null.
    """
    linked = link_flats(transactions).withColumnRenamed("flat_key", "flat")
    if registry.batch_ids():
        linked = materialize(linked.join(registry.read(), "txn_id", "left"), "linked")
        keyed = lookup(
            linked,
            aggregate(linked, ["flat"], oldest_key="nvl(min(flat_key), flat)"),
            ["flat"],
        )
    else:
        keyed = with_columns(linked, flat_key="bigint(NULL)", oldest_key="flat")
    keyed = materialize(keyed, "keyed-flats")
    new_mappings = keyed.where("flat_key IS NULL").selectExpr(
        "txn_id", "oldest_key AS flat_key"
    )
    if not new_mappings.isEmpty():
        registry.append(new_mappings)
    return keyed.selectExpr(
        "txn_id",
        "nvl(flat_key, oldest_key) AS flat_key",
        "* EXCEPT (txn_id, flat, flat_key, oldest_key)",
        "if(flat_key <> oldest_key, oldest_key, NULL) AS merged_into",
    )


def _normalize_addresses(transactions: DataFrame) -> DataFrame:
    """Return valid sales that have a complete address, with street, area and storey range normalized."""
    cleaned = spread(get_valid_sales(transactions), "txn_id").selectExpr(
        "txn_id",
        *(f"{category_value(name)} AS {name}" for name in _TEXT_COLUMNS),
        "rint(floor_area_sqm) AS floor_area_sqm",
        "sale_month",
        "resale_price",
    )
    cleaned = materialize(cleaned, "tidy")
    street_corrections = (
        cluster_street_names(cleaned)
        .where("canonical_name <> street_name")
        .selectExpr(*STREET_KEYS, "canonical_name")
    )
    with_address = sparse_lookup(
        cleaned.where("town <> '' AND street_name <> '' AND block <> ''"),
        street_corrections,
        STREET_KEYS,
    )
    with_address = with_columns(
        with_address, street_name="nvl(canonical_name, street_name)"
    )
    storey_corrections = _reconcile_storey_bands(with_address).where(
        "floors <> storey_range"
    )
    normalized = sparse_lookup(
        with_address.where(f"{lowest_floor('storey_range')} IS NOT NULL"),
        storey_corrections,
        FLAT_PROFILE_KEYS,
    )
    normalized = with_columns(normalized, storey_range="nvl(floors, storey_range)")
    return materialize(normalized.selectExpr(*cleaned.columns), "addresses")


def _reconcile_storey_bands(sales: DataFrame) -> DataFrame:
    """Map each valid storey band to `floors`: the narrower band in its stack with the largest overlap, or itself.

    Overlaps are not followed transitively, as that would merge a whole stack into one flat. Floor
    numbers have two digits, which bounds the number of bands per stack.
    """
    bands = with_columns(
        aggregate(sales, FLAT_PROFILE_KEYS, first_seen="min(txn_id)"),
        lowest=lowest_floor("storey_range"),
        highest=highest_floor("storey_range"),
    )
    stack_window = f"OVER (PARTITION BY {comma_join(prepend_key_hash(_STACK_KEYS))})"
    stack_expr = f"collect_list(struct(lowest, highest, first_seen, storey_range)) {stack_window}"
    gap_expr = "greatest(band.lowest, lowest) - least(band.highest, highest)"
    narrower_bands_expr = f"filter(stack, band -> {gap_expr} <= 0 AND band.highest - band.lowest < highest - lowest)"
    best_band_expr = f"array_min(transform({narrower_bands_expr}, band -> struct({gap_expr} AS apart, band.first_seen, band.storey_range)))"
    valid_bands = with_columns(bands, stack=stack_expr).where("lowest IS NOT NULL")
    return valid_bands.selectExpr(
        *FLAT_PROFILE_KEYS,
        f"nvl({best_band_expr}.storey_range, storey_range) AS floors",
    )


def _assign_flat_keys(sales: DataFrame) -> DataFrame:
    """Return `flat_key`, `flat_sales` and the number of other flats at the address (`rivals`) per `sale_id`."""
    monthly_groups = OrderedGroups.of(
        sales.drop("resale_price"), [*FLAT_PROFILE_KEYS, "sale_month"], ["txn_id"]
    )
    numbered = materialize(
        monthly_groups.looking_back(flat_number=RunningAggregate("sum", "1")).rows,
        "numbered",
    )
    # A flat has at most one sale per month, so these window partitions stay small.
    flat_window = f"OVER (PARTITION BY {comma_join(prepend_key_hash(FLAT_PROFILE_KEYS))}, flat_number)"
    keyed = with_columns(
        numbered,
        flat_key=f"min(txn_id) {flat_window}",
        flat_sales=f"count(*) {flat_window}",
    )
    ambiguous_addresses = aggregate(
        numbered.where("flat_number > 0"), FLAT_PROFILE_KEYS, rivals="max(flat_number)"
    )
    return lookup(keyed, ambiguous_addresses, FLAT_PROFILE_KEYS).selectExpr(
        "txn_id AS sale_id",
        "flat_key",
        "flat_sales",
        "rivals",
        "street_name",
        "storey_range",
    )
