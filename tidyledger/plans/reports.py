"""Data quality reports for a run: what failed, why, and from which source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidyledger.config import RunConfig, RunExpressions
from tidyledger.functions.text import category_value
from tidyledger.operators.frames import aggregate, comma_join, union_all, with_columns
from tidyledger.operators.lookup import lookup
from tidyledger.operators.outliers import is_high, is_low, quartiles, with_bounds
from tidyledger.operators.profiling import compute_drift, value_counts
from tidyledger.operators.quantiles import summarize
from tidyledger.operators.rules import failure_codes
from tidyledger.operators.spelling import find_closest_spellings
from tidyledger.operators.survivorship import top_n_per_key
from tidyledger.plans import stages
from tidyledger.plans.zones import Zones
from tidyledger.schema import (
    CATEGORY_FIELDS,
    FIELDS,
    YEARLY_PEER_KEYS,
    source_order_columns,
)


def failure_summary(failed: DataFrame) -> DataFrame:
    """Count failed rows per reason, treating each combination of codes as a separate reason."""
    return aggregate(failed, ["failure_reason"], row_count="count(*)")


def failed_values(master: DataFrame, config: RunConfig) -> DataFrame:
    """Return one row per rule violation with the raw source value, which is preserved through validation."""
    validated = stages.validate(
        with_columns(master, raw=f"struct({comma_join(FIELDS)})"), config
    )
    when_clauses = " ".join(
        f"WHEN '{rule.code}' THEN struct('{rule.column}' AS column_name, raw.{rule.column} AS raw_value)"
        for rule in stages.validation_rules(config)
    )
    lineage_columns = source_order_columns(master)
    violations = validated.selectExpr(
        *lineage_columns, "raw", f"explode({failure_codes('failure_reason')}) AS code"
    )
    return with_columns(violations, tested=f"CASE code {when_clauses} END").selectExpr(
        *lineage_columns, "code", "tested.*"
    )


def source_reconciliation(records: DataFrame, zones: Zones) -> DataFrame:
    """Reconcile each source file's row counts by outcome, including records that were never staged."""
    tables = {
        "raw_rows": records,
        "staged_rows": zones.ledger,
        "invalid_rows": zones.invalid,
        "duplicate_rows": zones.duplicates,
        "cleaned_rows": zones.sales,
        "review_rows": zones.review,
    }
    tagged = union_all(
        table.selectExpr("source_file", f"'{name}' AS figure")
        for name, table in tables.items()
    )
    return aggregate(
        tagged,
        ["source_file"],
        **{name: f"count_if(figure = '{name}')" for name in tables},
    ).selectExpr(
        "source_file",
        "staged_rows > 0 AS selected",
        "raw_rows",
        "raw_rows - staged_rows AS skipped_rows",
        "invalid_rows",
        "duplicate_rows",
        "cleaned_rows",
        "review_rows",
        "try_divide(invalid_rows + duplicate_rows, staged_rows) AS failure_rate",
    )


def category_domains(master: DataFrame, config: RunConfig) -> DataFrame:
    """Return each distinct town, flat type and model with its count and whether validation accepts it."""
    return stages.category_counts(master, config).where("value IS NOT NULL")


def suggest_categories(domains: DataFrame) -> DataFrame:
    """Match each rejected value in `category_domains` to the closest accepted value within edit distance 2, if any."""
    rejected = domains.where("NOT in_domain").selectExpr("column_name", "value")
    accepted = domains.where("in_domain").withColumnRenamed("row_count", "weight")
    matches = find_closest_spellings(
        rejected, accepted, ["column_name"]
    ).withColumnRenamed("weight", "suggestion_rows")
    return lookup(rejected, matches, ["column_name", "value"])


def category_drift(master: DataFrame, config: RunConfig) -> DataFrame:
    """Compute year-over-year distribution drift for each categorical column."""
    dated = with_columns(master, month_date=stages.SALE_MONTH)
    in_period = with_columns(
        dated.where(RunExpressions.of(config).covers("month_date")),
        year="year(month_date)",
    )
    return compute_drift(
        value_counts(in_period, CATEGORY_FIELDS, per=["year"], form=category_value),
        "year",
    )


def identifier_collisions(sales: DataFrame) -> DataFrame:
    """Return sales with a non-unique identifier, with the number of sales that share it as `sharing_count`."""
    counts = aggregate(
        sales, ["resale_identifier"], sharing_count="count(resale_identifier)"
    )
    return lookup(
        sales, counts.where("sharing_count > 1"), ["resale_identifier"], "inner"
    )


def collision_summary(sales: DataFrame) -> DataFrame:
    """Return a one-row summary of identifier uniqueness and hash collisions."""
    counts = aggregate(
        sales, ["resale_identifier", "hashed_resale_identifier"], sales="count(*)"
    )
    return aggregate(
        counts,
        [],
        row_count="nvl(sum(sales), 0)",
        distinct_identifiers="count(resale_identifier)",
        distinct_hashes="count(DISTINCT hashed_resale_identifier)",
        rows_sharing_identifier="nvl(sum(if(resale_identifier IS NOT NULL AND sales > 1, sales, 0)), 0)",
    )


def review_workload(
    sales: DataFrame, multipliers: Sequence[float] = (1, 1.5, 2, 2.5, 3, 4, 5)
) -> DataFrame:
    """Count the sales per year that each IQR multiplier would flag for review. Quartiles are computed only once."""
    priced = stages.with_unit_price(sales)
    scenarios = lookup(
        priced,
        summarize(priced, YEARLY_PEER_KEYS, **quartiles("price_per_sqm")),
        YEARLY_PEER_KEYS,
    ).selectExpr(
        "*",
        f"explode(array({comma_join(f'{multiplier}D' for multiplier in multipliers)})) AS multiplier",
    )
    counts = aggregate(
        with_bounds(scenarios, "multiplier"),
        ["year", "multiplier"],
        sale_count="count(*)",
        low_count=f"count_if({is_low('price_per_sqm')})",
        high_count=f"count_if({is_high('price_per_sqm')})",
    )
    return with_columns(counts, review_share="(low_count + high_count) / sale_count")


def record_outcomes(zones: Zones) -> DataFrame:
    """Return one row per staged record with its destination zone, failure reason, review flag and identifiers."""
    common_columns = [
        *source_order_columns(zones.staging),
        "remaining_lease_recomputed",
    ]
    cleaned = stages.with_hash(zones.transformed).selectExpr(
        *common_columns,
        "'cleaned' AS zone",
        "is_anomalous_price AS in_review",
        "resale_identifier",
        "hashed_resale_identifier",
    )
    failed = zones.failed.selectExpr(
        *common_columns, "'failed' AS zone", "false AS in_review", "failure_reason"
    )
    return union_all([cleaned, failed]).selectExpr(
        *common_columns[:-1],
        "zone",
        "failure_reason",
        common_columns[-1],
        "in_review",
        "resale_identifier",
        "hashed_resale_identifier",
    )


def audit_sample(zones: Zones, sample_size: int = 25, seed: int = 0) -> DataFrame:
    """Return a stratified sample of up to `sample_size` rows per failure or review reason for manual audit.

    Rows are ranked by a seeded hash of their lineage, so the sample does not depend on
    row order or partitioning.
    """
    lineage_columns = source_order_columns(zones.staging)
    population = zones.failed.selectExpr(
        *lineage_columns, "failure_reason AS reason"
    ).union(zones.review.selectExpr(*lineage_columns, "anomaly_reason"))
    sample = top_n_per_key(
        population,
        ["reason"],
        [f"xxhash64({seed}, {comma_join(lineage_columns)})", *lineage_columns],
        sample_size,
    )
    return lookup(
        sample, aggregate(population, ["reason"], stratum_rows="count(*)"), ["reason"]
    ).selectExpr(
        *lineage_columns,
        "reason",
        "stratum_rows",
        f"stratum_rows / least(stratum_rows, {sample_size}) AS weight",
    )
