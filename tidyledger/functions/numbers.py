"""SQL expressions for parsing numbers from untrusted strings and clamping them to a range."""

from __future__ import annotations

# A plain cast would also accept 'NaN', 'inf', '90f' and hexadecimal floats.
_DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_INTEGER_PATTERN = r"\A\s*+[+-]?+\d++\s*+\z"
_INFINITY = "double('inf')"


def parse_number(text: str) -> str:
    """Parse a finite decimal with optional sign, exponent and surrounding whitespace as a double; null if invalid."""
    number = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN if(abs({number}) < {_INFINITY}, {number}, NULL) END"


def parse_whole_number(text: str) -> str:
    """Parse a whole number, such as '1985' or '1985.0', as a 64-bit integer; null if invalid."""
    number = f"try_cast({text} AS DOUBLE)"
    # Detect a fractional part from the digits, since casting to double or decimal would round a tiny one away.
    integer_digits = rf"length(regexp_extract({text}, r'\A\s*+[+-]?+(\d*+)'))"
    last_nonzero_position = (
        rf"length(replace(regexp_extract({text}, r'\A\s*+[+-]?+([\d.]*[1-9])'), '.'))"
    )
    exponent = (
        rf"nvl(try_cast(regexp_extract({text}, r'[eE]([+-]?+\d++)') AS DOUBLE), 0)"
    )
    return f"""CASE
        WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({text} AS BIGINT)
        WHEN NOT {text} RLIKE r'{_DECIMAL_PATTERN}' THEN NULL
        WHEN {last_nonzero_position} = 0 THEN 0L
        WHEN {last_nonzero_position} <= {integer_digits} + {exponent} AND abs({number}) < power(2, 63)
        THEN try_cast(try_cast({text} AS DECIMAL(38, 0)) AS BIGINT)
    END"""


def is_positive(number: str) -> str:
    """Check whether a double is finite and positive. Spark orders NaN above infinity, so NaN is rejected."""
    return f"({number} > 0 AND {number} < {_INFINITY})"


def clamp(number: str, low: float, high: float) -> str:
    """Clamp a non-null number to the range from `low` to `high`."""
    return f"least(greatest({number}, {low!r}D), {high!r}D)"


def finite_exp(exponent: str) -> str:
    """Return `exp(exponent)`, clamping the exponent to prevent underflow and overflow."""
    return f"exp({clamp(exponent, -700, 700)})"
