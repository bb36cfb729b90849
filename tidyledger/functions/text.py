"""String helpers for whitespace normalization, SQL quoting and paths."""

from __future__ import annotations

from collections.abc import Iterable

# Unicode whitespace and the four ASCII separator control characters.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


def literal(text: str) -> str:
    """Escape and quote a Python string as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(values: Iterable[str]) -> str:
    """Format Python strings as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def squeeze_spaces(text: str) -> str:
    """Collapse consecutive whitespace into a single space and trim the result. Preserves nulls."""
    return f"trim(regexp_replace({text}, r'{_WHITESPACE_PATTERN}+', ' '))"


def needs_whitespace_normalization(exprs: Iterable[str]) -> str:
    """Return one cheap predicate over several strings. If it is false, `trim` is equivalent to `squeeze_spaces`."""
    joined = f"concat_ws('|', {', '.join(exprs)})"
    return rf"({joined} RLIKE r'\A[ -~]*+[^ -~]' OR contains({joined}, '  '))"


def strip_spaces(text: str) -> str:
    """Remove leading and trailing whitespace only."""
    return rf"regexp_replace({text}, r'\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z', '')"


def category_value(text: str) -> str:
    """Normalize a category for counting and comparison by collapsing whitespace and uppercasing."""
    return f"upper({squeeze_spaces(text)})"


def base_name(path: str) -> str:
    """Return the last component of a slash-separated path."""
    return f"substring_index({path}, '/', -1)"
