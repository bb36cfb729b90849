"""Column names, keys and reason codes for resale records."""

from __future__ import annotations

from pyspark.sql import DataFrame

# The fields of a source record, in published column order.
FIELDS = (
    "month",
    "town",
    "flat_type",
    "block",
    "street_name",
    "storey_range",
    "floor_area_sqm",
    "flat_model",
    "lease_commence_date",
    "remaining_lease",
    "resale_price",
)
OPTIONAL_FIELDS = ("remaining_lease",)
NUMBER_FIELDS = ("floor_area_sqm", "lease_commence_date", "resale_price")
UPPER_CASE_FIELDS = ("town", "flat_type", "street_name", "storey_range")
DOMAIN_FIELDS = ("town", "flat_type", "flat_model")
CATEGORY_FIELDS = (*DOMAIN_FIELDS, "storey_range")

# Deduplication key: records describe the same sale when all fields except the price match.
SALE_KEY = FIELDS[:-1]
YEARLY_PEER_KEYS = ("year", "town", "flat_type")
MONTHLY_PEER_KEYS = ("month_date", "town", "flat_type")

LINEAGE_COLUMNS = ("source_file", "source_row_number")
# Base names are not unique, so records read from files also carry the full path and archive member.
ORIGIN_COLUMNS = ("path", "member_path")

STAGED_COLUMNS = (*FIELDS, *LINEAGE_COLUMNS)
STANDARDIZED_COLUMNS = (*STAGED_COLUMNS, "month_date")
LEASE_COLUMNS = (
    "remaining_lease_years",
    "remaining_lease_months",
    "remaining_lease_recomputed",
    "remaining_lease_as_of_date",
)

# Reason codes assigned after validation.
DUPLICATE_REASON = "DUPLICATE_LOWER_PRICE"
ANOMALY_REASON = "POTENTIAL_PRICE_ANOMALY_IQR"


def source_order_columns(df: DataFrame) -> list[str]:
    """Return the columns of `df` that identify a record and define its source order."""
    return [name for name in (*ORIGIN_COLUMNS, *LINEAGE_COLUMNS) if name in df.columns]
