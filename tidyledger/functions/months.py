"""SQL expressions for calendar months and dates."""

from __future__ import annotations

_YEAR_MONTH_PATTERN = r"\A(?!0000)\d{4}-(?:0?[1-9]|1[0-2])\z"
_MICROS_PER_DAY = 86_400_000_000


def parse_month(text: str) -> str:
    """Parse 'YYYY-MM' or 'YYYY-M' into the first day of that month; null for any other format."""
    return f"CASE WHEN {text} RLIKE r'{_YEAR_MONTH_PATTERN}' THEN try_cast({text} AS DATE) END"


def month_number(date: str) -> str:
    """Return the number of months since the start of year 0, so that months can be subtracted directly."""
    return f"(year({date}) * 12 + month({date}) - 1)"


def month_start(month_index: str) -> str:
    """Convert a `month_number` to the first day of that month."""
    return f"add_months(DATE '2000-01-01', {month_index} - 24000)"


def utc_day(instant: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({instant})"
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}))"
