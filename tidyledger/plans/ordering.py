"""Deterministic row ordering for previews and for exports that can be compared line by line.

Rows follow source order, except that rejected duplicates are sorted by sale key and then
by descending price.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyledger.functions.text import quoted
from tidyledger.operators.frames import aggregate, comma_join, with_columns
from tidyledger.operators.lookup import lookup
from tidyledger.operators.survivorship import preference_sort_key
from tidyledger.plans.stages import IS_DUPLICATE
from tidyledger.plans.zones import Zones
from tidyledger.schema import FIELDS, LEASE_COLUMNS, SALE_KEY, source_order_columns
from tidyledger.session import run_concurrently
from tidyledger.sinks.csv import read_csv, write_csv
from tidyledger.storage import COMPRESSION_OPTIONS, escape_glob, materialize

_SALE_SORT_KEYS = [
    *(term for name in SALE_KEY for term in (f"{name} IS NULL", name)),
    "-resale_price",
]


def build_previews(zones: Zones) -> dict[str, DataFrame]:
    """Return the first rows of each stage with their `position`, lineage, month, town, flat type and report columns."""
    lineage_columns = source_order_columns(zones.staging)

    def build_preview(
        df: DataFrame, limit: int, columns: Sequence[str], sort_keys: Sequence[str] = ()
    ) -> DataFrame:
        sort_keys = [*sort_keys, *lineage_columns]
        top_rows = df.orderBy(*map(F.expr, sort_keys)).limit(limit)
        output_columns = dict.fromkeys(
            [*lineage_columns, "month", "town", "flat_type", *columns]
        )
        return top_rows.selectExpr(
            f"row_number() OVER (ORDER BY {comma_join(sort_keys)}) AS position",
            *output_columns,
        )

    price_columns = [
        "floor_area_sqm",
        "resale_price",
        "price_per_sqm",
        "is_anomalous_price",
        "anomaly_reason",
    ]
    return {
        "master": build_preview(zones.staging, 5, FIELDS),
        "lease": build_preview(
            zones.cleaned, 5, ["lease_commence_date", *LEASE_COLUMNS]
        ),
        "anomalies": build_preview(zones.review, 10, price_columns),
        "identifiers": build_preview(
            zones.transformed, 5, ["block", "resale_price", "resale_identifier"]
        ),
        "duplicates": build_preview(
            zones.duplicates, 10, zones.duplicates.columns, _SALE_SORT_KEYS
        ),
    }


def export_sorted_csv(zones: Zones, output_dir: str) -> None:
    """Write the cleaned and failed zones as CSV files that are globally sorted when read in file name order.

    The sort is range-partitioned with lineage as the final tiebreaker, so a hot key cannot skew file or task sizes.
    """
    lineage_columns = source_order_columns(zones.staging)
    invalid_rows_first = (
        f"if({IS_DUPLICATE}, {preference_sort_key(_SALE_SORT_KEYS)}, NULL)"
    )
    sorted_zones = {
        "cleaned": zones.cleaned.orderBy(*lineage_columns),
        "failed": zones.failed.orderBy(F.expr(invalid_rows_first), *lineage_columns),
    }
    writes = [
        partial(write_csv, df, f"{output_dir}/{zone}")
        for zone, df in sorted_zones.items()
    ]
    run_concurrently(zones.staging.sparkSession, writes)


def read_export(
    spark: SparkSession, output_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read the output of `export_sorted_csv`, returning `zone`, a 1-based `position` per zone and `columns` as strings.

    Each file is read by a single task, so its row IDs are consecutive and one offset per file maps them to positions.
    """

    def read_with_row_ids(zone: str) -> DataFrame:
        df = read_csv(spark, escape_glob(f"{output_dir}/{zone}"))
        column_exprs = (
            quoted(name) if name in df.columns else "string(NULL)" for name in columns
        )
        return df.selectExpr(
            f"'{zone}' AS zone",
            "_metadata.file_name AS file",
            "monotonically_increasing_id() AS number",
            *(f"{expr} AS exported_{index}" for index, expr in enumerate(column_exprs)),
        )

    records = materialize(
        read_with_row_ids("cleaned").union(read_with_row_ids("failed")),
        "export",
        **COMPRESSION_OPTIONS,
    )
    file_stats = aggregate(
        records, ["zone", "file"], records="count(*)", first_number="min(number)"
    )
    preceding_row_count = (
        "sum(records) OVER (PARTITION BY zone ORDER BY length(file), file) - records"
    )
    offsets = file_stats.selectExpr(
        "zone", "file", f"{preceding_row_count} + 1 - first_number AS shift"
    )
    output_exprs = (f"exported_{index} AS {name}" for index, name in enumerate(columns))
    return lookup(records, offsets, ["zone", "file"]).selectExpr(
        "zone", "number + shift AS position", *output_exprs
    )
