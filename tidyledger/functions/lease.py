"""SQL expressions for calculating, formatting and parsing lease durations."""

from __future__ import annotations

_STATED_LEASE_PATTERN = r"(?i)\A *(\d{1,3})(?:\.0| years(?: (\d{1,3}) months)?)? *\z"


def months_left(commence_year: str, as_of_date: str, lease_years: str) -> str:
    """Return the lease months remaining from the month of `as_of_date`, floored at zero. Leases start on 1 January."""
    months = f"(bigint({commence_year}) + {lease_years} - year({as_of_date})) * 12 + 1 - month({as_of_date})"
    return f"CASE WHEN {commence_year} IS NOT NULL AND {as_of_date} IS NOT NULL THEN greatest({months}, 0) END"


def format_lease(months: str) -> str:
    """A number of months as text like '57 years 06 months'."""
    return f"concat(string(({months}) div 12), ' years ', lpad(string(({months}) % 12), 2, '0'), ' months')"


def stated_months(text: str) -> str:
    """Months in a source's own figure: '68', '68.0', '68 years' or '68 years 04 months'; else null."""
    years, months = (
        f"bigint('0' || regexp_extract({text}, r'{_STATED_LEASE_PATTERN}', {group}))"
        for group in (1, 2)
    )
    return f"CASE WHEN {text} RLIKE r'{_STATED_LEASE_PATTERN}' THEN {years} * 12 + {months} END"
