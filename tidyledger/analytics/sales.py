"""Shared definitions of valid sales, buildings and comparable flats."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidyledger.functions.months import month_number
from tidyledger.functions.numbers import is_positive
from tidyledger.operators.frames import with_columns
from tidyledger.plans.stages import with_unit_price
from tidyledger.schema import MONTHLY_PEER_KEYS

BUILDING_KEYS = ("town", "street_name", "block")
# The data has no unique flat identifier; this composite key is the closest approximation.
FLAT_PROFILE_KEYS = (*BUILDING_KEYS, "storey_range", "flat_type", "floor_area_sqm")
MARKET_KEYS = ("town", "flat_type")

HAS_PLAUSIBLE_LEASE = "lease_commence_date BETWEEN 1900 AND year"


def get_valid_sales(transactions: DataFrame) -> DataFrame:
    """Return the rows with a non-null month, town and flat type, and a finite, positive price and area.

    Adds `price_per_sqm`, `year` and the sequential month number `sale_month`.
    """
    filtered = transactions.where(
        f"{is_positive('resale_price')} AND {is_positive('floor_area_sqm')}"
    )
    return with_columns(
        with_unit_price(filtered.dropna(subset=MONTHLY_PEER_KEYS)),
        sale_month=month_number("month_date"),
    )
