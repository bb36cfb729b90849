"""Record identity checks for cleaned sales: near-duplicates, unique identifiers and disclosure risk."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tidyledger.functions.text import literal
from tidyledger.operators.frames import (
    aggregate,
    aggregate_by_sorting,
    comma_join,
    union_all,
    with_columns,
)
from tidyledger.operators.lookup import lookup
from tidyledger.operators.sequences import OrderedGroups, RunningAggregate
from tidyledger.schema import SALE_KEY, source_order_columns

# Deduplication key fields that publishers format inconsistently.
NOTATION_FIELDS = ("month", "block", "flat_model", "remaining_lease")
_NORMALIZED_SALE_KEY = (
    "month_date",
    "plain_block",
    "plain_model",
    *(name for name in SALE_KEY if name not in NOTATION_FIELDS),
)

# Sets of hashed-zone columns that an attacker could know and use to re-identify a sale.
QUASI_IDENTIFIERS = {
    "flat_and_month": (
        "town",
        "street_name",
        "block",
        "storey_range",
        "flat_type",
        "month_date",
    ),
    "building_and_month": ("town", "street_name", "block", "month_date"),
    "building_and_year": ("town", "street_name", "block", "year"),
    "street_and_year": ("town", "street_name", "year"),
    "town_type_and_month": ("town", "flat_type", "month_date"),
    "identifier": ("hashed_resale_identifier",),
}


def find_notation_duplicates(sales: DataFrame) -> DataFrame:
    """Return duplicates missed because of formatting differences, each with the record that should replace it.

    The deduplication key compares text exactly. This check treats '2016-1' and '2016-01' as equal, compares
    block and model case-insensitively, and ignores the source's remaining lease. The `kept_` columns identify
    the record chosen by the standard survivorship rule, and `differs_in` lists the differing fields, separated by '|'.
    """
    lineage_columns = source_order_columns(sales)
    normalized = with_columns(
        sales, plain_block="upper(block)", plain_model="upper(flat_model)"
    )
    survivor_expr = f"min(struct(-resale_price AS shortfall, {comma_join([*lineage_columns, *NOTATION_FIELDS])}))"
    duplicate_groups = aggregate_by_sorting(
        normalized, _NORMALIZED_SALE_KEY, kept=survivor_expr, filings="count(*)"
    ).where("filings > 1")
    diff_exprs = comma_join(
        f"if({name} <=> kept.{name}, NULL, '{name}')" for name in NOTATION_FIELDS
    )
    compared = lookup(
        normalized, duplicate_groups, _NORMALIZED_SALE_KEY, "inner"
    ).selectExpr(
        *lineage_columns,
        "resale_price",
        *(f"kept.{name} AS kept_{name}" for name in lineage_columns),
        "-kept.shortfall AS kept_price",
        f"concat_ws('|', {diff_exprs}) AS differs_in",
    )
    return compared.where("differs_in <> ''")


def with_unique_identifier(sales: DataFrame) -> DataFrame:
    """Return sales that have a resale identifier, adding a `unique_identifier` that appends a sequence number to it.

    Sequence numbers follow month and then source order, so sales from later months never renumber earlier ones.
    """
    sort_keys = ["month_date", *source_order_columns(sales)]
    id_groups = OrderedGroups.of(
        sales.where("resale_identifier IS NOT NULL"), ["resale_identifier"], sort_keys
    )
    counted = id_groups.looking_back(earlier=RunningAggregate("sum", "1")).rows
    numbered = with_columns(
        counted,
        unique_identifier="concat(resale_identifier, '-', string(nvl(earlier, 0) + 1))",
    )
    return numbered.drop("earlier")


def disclosure_risk(
    hashed: DataFrame,
    quasi_identifiers: Mapping[str, Sequence[str]] = QUASI_IDENTIFIERS,
    min_group_size: int = 5,
) -> DataFrame:
    """Measure re-identification risk for each set of `quasi_identifiers` (k-anonymity; Sweeney, 2002).

    Sales with the same quasi-identifier values form a group. `unique_sales` counts sales in groups of one,
    and `exposed_sales` counts those in groups smaller than `min_group_size`. Each set is aggregated
    separately, so a task never holds the groups of more than one set.
    """
    group_sizes = union_all(
        hashed.groupBy(*columns)
        .agg(count("*").alias("sales"))
        .selectExpr(f"{literal(name)} AS knowledge", "sales")
        for name, columns in quasi_identifiers.items()
    )
    risks = aggregate(
        group_sizes,
        ["knowledge"],
        sale_count="sum(sales)",
        group_count="count(*)",
        unique_sales="count_if(sales = 1)",
        exposed_sales=f"sum(if(sales < {min_group_size}, sales, 0))",
    )
    return with_columns(risks, exposed_share="exposed_sales / sale_count")
