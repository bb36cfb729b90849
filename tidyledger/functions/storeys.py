"""SQL expressions for storey ranges such as '07 TO 09'."""

from __future__ import annotations

from tidyledger.functions.numbers import parse_number


def has_band_format(storey_range: str) -> str:
    """Check whether the string consists of two digits, ' TO ' and two digits."""
    return rf"({storey_range} RLIKE r'\A\d\d TO \d\d\z')"


def is_descending(storey_range: str) -> str:
    """Check whether both bounds are numeric and the first is greater. Accepts any format, such as '12-10'."""
    first, last = (f"{side}({storey_range}, 2)" for side in ("left", "right"))
    numeric_comparison = (
        f"coalesce({parse_number(first)} > {parse_number(last)}, false)"
    )
    return (
        f"if({has_band_format(storey_range)}, {first} > {last}, {numeric_comparison})"
    )


def _extract_floor(storey_range: str, side: str) -> str:
    is_valid_range = f"{has_band_format(storey_range)} AND left({storey_range}, 2) <= right({storey_range}, 2)"
    return f"CASE WHEN {is_valid_range} THEN try_cast({side}({storey_range}, 2) AS INT) END"


def lowest_floor(storey_range: str) -> str:
    """Return the lower bound of a storey range; null if it is malformed or descending."""
    return _extract_floor(storey_range, "left")


def highest_floor(storey_range: str) -> str:
    """Return the upper bound of a storey range; null if it is malformed or descending."""
    return _extract_floor(storey_range, "right")


def middle_floor(storey_range: str) -> str:
    """Return the midpoint of a storey range; null if it is malformed or descending."""
    return f"(({lowest_floor(storey_range)} + {highest_floor(storey_range)}) / 2)"
