"""Suggest corrections for invalid and flagged rows whose intended value is unambiguous."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidyledger.config import RunConfig
from tidyledger.functions.text import category_value, squeeze_spaces
from tidyledger.operators.frames import comma_join, with_columns
from tidyledger.operators.lookup import Lookup
from tidyledger.operators.outliers import is_outlier
from tidyledger.plans import stages
from tidyledger.plans.reports import category_domains, suggest_categories
from tidyledger.schema import (
    DOMAIN_FIELDS,
    FIELDS,
    YEARLY_PEER_KEYS,
    source_order_columns,
)
from tidyledger.storage import materialize

# Regex (pattern, replacement) pairs that normalize unambiguous format variants, applied in order.
FORMAT_REWRITE_RULES = {
    "month": [
        (r"^(\d{4})[/.]?(\d\d)$", "$1-$2"),
        (r"^(\d\d?)[-/](\d{4})$", "$2-$1"),
        (r"^(\d{4}-\d\d)-\d\d$", "$1"),
    ],
    "storey_range": [
        (r"(?i)^(\d\d?) ?(?:TO|-) ?(\d\d?)$", "$1 TO $2"),
        (r"\b(\d)\b", "0$1"),
    ],
    "floor_area_sqm": [
        (r"(?i) ?sqm$", ""),
        (r"^(\d+),(\d\d?)$", "$1.$2"),
    ],
    "lease_commence_date": [
        (r"^(\d{4})-\d\d-\d\d$", "$1"),
    ],
    "resale_price": [
        (r"^\$", ""),
        (r"(?<=\d),(?=\d{3}\b)", ""),
    ],
}


def repair_invalid_rows(master: DataFrame, config: RunConfig) -> DataFrame:
    """Return the invalid rows that pass validation after repair, standardized and with their `former_reason`.

    Format variants are normalized, and a rare category is replaced by an accepted value at edit distance 1
    with the same digits. Missing or implausible values are not imputed. The result is only a
    suggestion: no zone is modified, and the repaired rows may still be duplicates.
    """
    domains = materialize(category_domains(master, config), "domains")
    accepted = stages.accepted_categories(domains)
    validated = stages.validate(
        with_columns(master, raw=f"struct({comma_join(FIELDS)})"), config, accepted
    )
    invalid = validated.where(stages.IS_FAILED).selectExpr(
        "raw.*", *source_order_columns(master), "failure_reason AS former_reason"
    )
    repaired = _correct_category_spellings(
        _normalize_formats(materialize(invalid, "invalid")), domains
    )
    return (
        stages.validate(repaired, config, accepted)
        .where(stages.IS_KEPT)
        .drop("failure_reason")
    )


def triage_prices(
    sales: DataFrame, bounds: Lookup, extreme_ratio: float = 2.0
) -> DataFrame:
    """Return sales outside their peer group's `bounds`, classified by `finding` to prioritize manual review.

    DECIMAL_SLIP: shifting the decimal point gives a price within bounds, returned as `suggested_price`.
    FAR_OUT: the unit price differs from the midpoint of the bounds by a factor of at least `extreme_ratio`.
    NEAR_BOUND: any other outlier, which is often just a very good or very poor flat.
    """
    outliers = bounds.join(stages.with_unit_price(sales)).where(
        is_outlier("price_per_sqm")
    )
    scored = with_columns(
        outliers,
        ratio_to_usual="try_divide(price_per_sqm, (lower_bound + upper_bound) / 2)",
    )
    finding = f"""CASE
        WHEN slip <> 1 AND try_divide(price_per_sqm, slip) BETWEEN lower_bound AND upper_bound THEN 'DECIMAL_SLIP'
        WHEN ratio_to_usual >= {extreme_ratio}D OR ratio_to_usual * {extreme_ratio}D <= 1 THEN 'FAR_OUT'
        ELSE 'NEAR_BOUND'
    END"""
    return with_columns(
        with_columns(scored, slip="power(10, rint(log10(ratio_to_usual)))"),
        finding=finding,
    ).selectExpr(
        *source_order_columns(sales),
        *YEARLY_PEER_KEYS,
        "resale_price",
        "ratio_to_usual",
        "finding",
        "if(finding = 'DECIMAL_SLIP', try_divide(resale_price, slip), NULL) AS suggested_price",
    )


def _normalize_formats(df: DataFrame) -> DataFrame:
    column_exprs = {name: squeeze_spaces(name) for name in FORMAT_REWRITE_RULES}
    for name, rules in FORMAT_REWRITE_RULES.items():
        for pattern, replacement in rules:
            column_exprs[name] = (
                f"regexp_replace({column_exprs[name]}, r'{pattern}', '{replacement}')"
            )
    return with_columns(df, **column_exprs)


def _correct_category_spellings(df: DataFrame, domains: DataFrame) -> DataFrame:
    same_digits = (
        "regexp_replace(value, '[^0-9]', '') = regexp_replace(suggestion, '[^0-9]', '')"
    )
    safe_matches = suggest_categories(domains).where(f"distance = 1 AND {same_digits}")
    corrections = Lookup(
        safe_matches.selectExpr("column_name", "value", "suggestion"),
        ["column_name", "value"],
        store=True,
    )
    for name in DOMAIN_FIELDS:
        joined = corrections.join(df, on=[f"'{name}'", category_value(name)])
        df = with_columns(joined, **{name: f"nvl(suggestion, {name})"}).drop(
            "suggestion"
        )
    return df
