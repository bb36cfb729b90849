"""SQL expressions for the nine-character resale identifier and its hash."""

from __future__ import annotations


def block_code(block: str) -> str:
    """Return the first three digits of a block, left-padded with zeros: '12A' gives '012'."""
    return f"lpad(left(regexp_replace({block}, '[^0-9]+', ''), 3), 3, '0')"


def price_code(mean_price: str) -> str:
    """Return the first two digits of a price after half-even rounding: 99999.5 gives '10'."""
    return f"CASE WHEN {mean_price} IS NOT NULL THEN left(format_string('%02.0f', rint({mean_price})), 2) END"


def resale_identifier(
    block: str, peer_price_code: str, month_date: str, town: str
) -> str:
    """Concatenate 'S', block code, price code, month and the town's initial; null if any part is missing."""
    month = f"lpad(string(month({month_date})), 2, '0')"
    return f"concat('S', {block_code(block)}, {peer_price_code}, {month}, nullif(left({town}, 1), ''))"


def identifier_hash(identifier: str) -> str:
    """Return the unsalted SHA-256 hash of an identifier as lowercase hexadecimal."""
    return f"sha2({identifier}, 256)"


def packed_hash(digest: str) -> str:
    """Encode a digest as binary, at about half the size if it is lowercase hex. Preserves uniqueness and nulls."""
    text = f"string({digest})"
    is_hexadecimal = f"lower(hex(unhex({text}))) = {text}"
    return f"if({is_hexadecimal}, concat(X'00', unhex({text})), concat(X'01', binary({text})))"
