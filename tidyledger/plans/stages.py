"""Stages of the cleaning pipeline. Each can be called independently and passes extra columns through.

    build_staging_master -> standardize -> validate -> mark_duplicates -> with_remaining_lease
                         -> flag_prices -> with_identifier -> with_hash

The SQL lambda in `standardize` also acts as a whole-stage codegen barrier: Spark does not fuse an
operator containing one with adjacent operators. When fused, these steps generate a method too large
for the JVM to JIT-compile, which runs three times slower.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tidyledger.config import Config, RunExpressions
from tidyledger.functions.identifiers import (
    identifier_hash,
    price_code,
    resale_identifier,
)
from tidyledger.functions.lease import format_lease, months_left
from tidyledger.functions.months import parse_month
from tidyledger.functions.numbers import is_positive, parse_number, parse_whole_number
from tidyledger.functions.storeys import has_band_format, is_descending
from tidyledger.functions.text import (
    category_value,
    literals,
    needs_whitespace_normalization,
    squeeze_spaces,
)
from tidyledger.operators.frames import aggregate, fingerprint, comma_join, with_columns
from tidyledger.operators.lookup import Lookup, LongTailLookup
from tidyledger.operators.outliers import is_outlier, with_bounds
from tidyledger.operators.profiling import value_counts
from tidyledger.operators.quantiles import count_values, quantiles_from_counts
from tidyledger.operators.rules import Rule, failure_reason
from tidyledger.operators.sieve import BloomFilter
from tidyledger.operators.sizing import (
    is_small,
    largest_input_bytes,
    spread,
    estimate_task_count,
)
from tidyledger.operators.survivorship import (
    desc_nulls_last_keys,
    mark_best,
    with_survivor,
)
from tidyledger.schema import (
    ANOMALY_REASON,
    DOMAIN_FIELDS,
    DUPLICATE_REASON,
    FIELDS,
    MONTHLY_PEER_KEYS,
    NUMBER_FIELDS,
    SALE_KEY,
    UPPER_CASE_FIELDS,
    YEARLY_PEER_KEYS,
    source_order_columns,
)
from tidyledger.sinks.partitions import materialize_by_month
from tidyledger.storage import COMPRESSED_SMALL_FILE_OPTIONS, materialize

# Maps an identifier SQL expression to the SQL expression for its hash.
HashFunction = Callable[[str], str]

IS_KEPT = "failure_reason IS NULL"
IS_FAILED = "failure_reason IS NOT NULL"
IS_DUPLICATE = f"failure_reason = '{DUPLICATE_REASON}'"
IS_INVALID = f"failure_reason <> '{DUPLICATE_REASON}'"

# Staging filters on the raw month; downstream stages use the whitespace-normalized month.
RAW_MONTH = parse_month("month")
SALE_MONTH = f"coalesce({RAW_MONTH}, {parse_month(squeeze_spaces('month'))})"


def is_stageable(config: Config) -> str:
    """Return a SQL predicate matching raw rows that are in the run period or have an unparseable month."""
    return f"coalesce({RunExpressions.of(config).covers(RAW_MONTH)}, true)"


def select_sources(
    records: DataFrame, config: Config, *, reused: bool = False
) -> Lookup:
    """Build a lookup of the `source_file` values with at least one record in the run period."""
    in_period = records.where(RunExpressions.of(config).covers(RAW_MONTH))
    return Lookup(
        in_period.selectExpr("source_file").distinct(), ["source_file"], store=reused
    )


def build_staging_master(
    records: DataFrame, config: Config, sources: Lookup | None = None
) -> DataFrame:
    """Return the staging master: the stageable rows of the selected source files, unchanged."""
    sources = sources or select_sources(records, config)
    if not sources.is_large:
        return sources.join(records.where(is_stageable(config)), "semi")
    # In-period rows always belong to a selected file, so only the few with unparseable months need the shuffle.
    in_period = records.where(RunExpressions.of(config).covers(RAW_MONTH))
    return in_period.union(
        sources.once(sources.join(records.where(f"{RAW_MONTH} IS NULL"), "semi"))
    )


def standardize(master: DataFrame) -> DataFrame:
    """Normalize whitespace and case, cast numeric fields and add `month_date`. Unparseable values become null."""
    text_fields = [name for name in FIELDS if name not in NUMBER_FIELDS]
    normalize_expr = (
        f"transform(array({comma_join(text_fields)}), text -> {squeeze_spaces('text')})"
    )
    typed = with_columns(
        spread(with_columns(master, month_date=SALE_MONTH), "month_date"),
        _squeezed=f"if({needs_whitespace_normalization(text_fields)}, {normalize_expr}, NULL)",
        floor_area_sqm=parse_number("floor_area_sqm"),
        lease_commence_date=parse_whole_number("lease_commence_date"),
        resale_price=parse_number("resale_price"),
    )
    text_exprs = {
        name: f"coalesce(_squeezed[{index}], trim({name}))"
        for index, name in enumerate(text_fields)
    }
    text_exprs |= {name: f"upper({text_exprs[name]})" for name in UPPER_CASE_FIELDS}
    return with_columns(typed, **text_exprs).drop("_squeezed")


def category_counts(master: DataFrame, config: Config) -> DataFrame:
    """Count each town, flat type and model, setting `in_domain` for values that meet the minimum frequency."""
    run_exprs = RunExpressions.of(config)
    counts = value_counts(
        master, DOMAIN_FIELDS, per=run_exprs.run_keys, form=category_value
    )
    return with_columns(
        counts, in_domain=f"row_count >= {run_exprs.minimum_category_frequency}"
    )


def accepted_categories(
    counts: DataFrame, run_keys: Sequence[str] = (), *, reused: bool = False
) -> Lookup:
    """Build a lookup of accepted values from `category_counts`, with an `accepted_in` bitmask (one bit per column).

    All three columns share one lookup table, so it is computed and broadcast only once.
    """
    keys = [*run_keys, "value"]
    column_bit = f"shiftleft(1, int(array_position(array({literals(DOMAIN_FIELDS)}), column_name)) - 1)"
    accepted = aggregate(
        counts.where("in_domain AND value IS NOT NULL"),
        keys,
        accepted_in=f"bit_or({column_bit})",
    )
    return Lookup(accepted, keys, store=reused, never_null=["value"])


def _is_accepted(column: str) -> str:
    return f"getbit({column}_accepted_in, {DOMAIN_FIELDS.index(column)}) = 1"


def validation_rules(config: Config) -> list[Rule]:
    """Return the twelve validation rules in the order their failure codes are reported."""
    run_exprs = RunExpressions.of(config)
    return [
        Rule("INVALID_MONTH_FORMAT", "month", "month_date IS NOT NULL"),
        Rule(
            "MONTH_OUT_OF_SCOPE",
            "month",
            f"month_date IS NULL OR {run_exprs.covers('month_date')}",
        ),
        Rule("INVALID_TOWN", "town", _is_accepted("town")),
        Rule("INVALID_FLAT_TYPE", "flat_type", _is_accepted("flat_type")),
        Rule("INVALID_FLAT_MODEL", "flat_model", _is_accepted("flat_model")),
        Rule("INVALID_STOREY_RANGE", "storey_range", has_band_format("storey_range")),
        Rule(
            "INVALID_STOREY_ORDER",
            "storey_range",
            f"NOT {is_descending('storey_range')}",
        ),
        Rule("INVALID_BLOCK", "block", "block RLIKE '[0-9]'"),
        Rule("MISSING_STREET_NAME", "street_name", "street_name <> ''"),
        Rule("INVALID_FLOOR_AREA", "floor_area_sqm", "floor_area_sqm > 0"),
        Rule(
            "INVALID_LEASE_COMMENCE_YEAR",
            "lease_commence_date",
            f"lease_commence_date BETWEEN 1 AND year({run_exprs.as_of_date})",
        ),
        Rule("INVALID_RESALE_PRICE", "resale_price", "resale_price > 0"),
    ]


def validate(
    master: DataFrame, config: Config, category_lookup: Lookup | None = None
) -> DataFrame:
    """Standardize raw rows and add `failure_reason`, which is null for valid rows.

    Accepted categories are derived from value frequencies in `master` unless `category_lookup` is provided.
    """
    category_lookup = category_lookup or accepted_categories(
        category_counts(master, config), RunExpressions.of(config).run_keys
    )
    rows = standardize(master)
    columns = rows.columns
    for name in DOMAIN_FIELDS:
        rows = category_lookup.join(
            rows,
            on=[
                *category_lookup.keys[:-1],
                name if name in UPPER_CASE_FIELDS else f"upper({name})",
            ],
        )
        rows = rows.withColumnRenamed("accepted_in", f"{name}_accepted_in")
    rows = rows.selectExpr(
        *columns, f"{failure_reason(validation_rules(config))} AS failure_reason"
    )
    return with_columns(
        rows, failure_reason="if(failure_reason = '', NULL, failure_reason)"
    )


def with_remaining_lease(
    rows: DataFrame, config: Config, only: str = "true"
) -> DataFrame:
    """Add the remaining lease at the as-of date for rows matching the SQL predicate `only`."""
    run_exprs = RunExpressions.of(config)
    remaining_months = months_left(
        "lease_commence_date", run_exprs.as_of_date, run_exprs.lease_years
    )
    return with_columns(
        with_columns(rows, _months=f"if({only}, {remaining_months}, NULL)"),
        remaining_lease_years="_months div 12",
        remaining_lease_months="_months % 12",
        remaining_lease_recomputed=format_lease("_months"),
        remaining_lease_as_of_date=f"if({only}, string({run_exprs.as_of_date}), NULL)",
    ).drop("_months")


def mark_duplicates(
    rows: DataFrame, within: Sequence[str] = (), row_id: Sequence[str] = ()
) -> DataFrame:
    """Set the duplicate `failure_reason` on all but the highest-priced row for each sale key.

    Only rows without a failure reason are considered, and the `within` columns extend the key. Ties are
    broken by the lowest `row_id`, which defaults to the lineage columns, or to read order if they are absent.
    """
    if "failure_reason" not in rows.columns:
        rows = with_columns(rows, failure_reason="string(NULL)")
    row_id = row_id or source_order_columns(rows)
    if not row_id:
        rows = materialize(
            with_columns(rows, _row="monotonically_increasing_id()"), "numbered"
        )
        row_id = ["_row"]
    marked = mark_best(
        rows,
        [*within, *SALE_KEY],
        desc_nulls_last_keys("resale_price"),
        row_id,
        competes=IS_KEPT,
    )
    reason_expr = f"if(is_best, NULL, coalesce(failure_reason, '{DUPLICATE_REASON}'))"
    return with_columns(marked, failure_reason=reason_expr).drop("is_best", "_row")


def mark_rare_duplicates(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Mark duplicates in validated rows. For large inputs, a Bloom filter limits the shuffle to likely duplicates."""
    if is_small(rows):
        return mark_duplicates(rows, within)
    rows = materialize(rows, "validated", **COMPRESSED_SMALL_FILE_OPTIONS)
    dedup_keys = [*within, *SALE_KEY]
    candidates, non_candidates = BloomFilter.of_repeats(
        rows.where(IS_KEPT), dedup_keys
    ).split(rows, dedup_keys)
    return non_candidates.unionByName(mark_duplicates(candidates, within))


def mark_duplicates_by_month(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Mark duplicates in a large input like `mark_rare_duplicates`, clustering the output by month.

    Each partition holds few months, and a large month spans many partitions. Rows are sorted by
    month and address within each partition to improve compression.
    """
    (materialized, clustered), dedup_keys = materialize_by_month(rows, "validated"), [
        *within,
        *SALE_KEY,
    ]
    bloom_filter = BloomFilter.of_repeats(materialized.where(IS_KEPT), dedup_keys)
    sort_keys = [*MONTHLY_PEER_KEYS, "block", *source_order_columns(rows)]
    num_partitions = estimate_task_count(
        rows.sparkSession, largest_input_bytes(materialized)
    )
    candidates = mark_duplicates(
        bloom_filter.split(materialized, dedup_keys)[0], within
    ).repartitionByRange(num_partitions, *sort_keys)
    return (
        bloom_filter.split(clustered, dedup_keys)[1]
        .unionByName(candidates)
        .sortWithinPartitions(*sort_keys)
    )


def deduplicate(
    rows: DataFrame, row_id: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Apply `mark_duplicates` and return the retained rows and the rejected duplicates."""
    marked = mark_duplicates(rows, row_id=row_id)
    return marked.where(IS_KEPT).drop("failure_reason"), marked.where(IS_DUPLICATE)


def explain_duplicates(rows: DataFrame, row_id: str) -> DataFrame:
    """Mark duplicates in a typed, unvalidated table, adding `survivor` and `key_rows` for each sale key."""
    normalized = with_columns(rows, floor_area_sqm="nanvl(floor_area_sqm, NULL)")
    annotated = with_survivor(
        normalized, SALE_KEY, desc_nulls_last_keys("resale_price"), row_id
    )
    return with_columns(
        annotated, failure_reason=f"if({row_id} = survivor, NULL, '{DUPLICATE_REASON}')"
    )


def with_unit_price(rows: DataFrame) -> DataFrame:
    """Add `price_per_sqm` and the `year` of the sale."""
    return with_columns(
        rows,
        price_per_sqm="try_divide(resale_price, floor_area_sqm)",
        year="year(month_date)",
    )


def price_bounds(sales: DataFrame, config: Config, *, reused: bool = False) -> Lookup:
    """Compute the IQR-based `lower_bound` and `upper_bound` of price per square metre by year, town and flat type."""
    run_exprs = RunExpressions.of(config)
    keys = [*run_exprs.run_keys, *YEARLY_PEER_KEYS]
    counts = count_values(
        with_unit_price(sales).dropna(subset=YEARLY_PEER_KEYS), keys, "price_per_sqm"
    )
    quartiles = quantiles_from_counts(counts, keys, {"q1": 0.25, "q3": 0.75})
    bounds = with_bounds(quartiles, run_exprs.anomaly_iqr_multiplier).drop("q1", "q3")
    return LongTailLookup(
        bounds, keys, "value_count", store=reused, never_null=YEARLY_PEER_KEYS
    )


def flag_prices(
    sales: DataFrame, config: Config, bounds: Lookup | None = None
) -> DataFrame:
    """Add the unit price and flag sales outside their peer group's bounds. No rows are dropped."""
    bounds = bounds or price_bounds(sales, config)
    flagged = with_columns(
        bounds.join(with_unit_price(sales)),
        is_anomalous_price=is_outlier("price_per_sqm"),
    )
    reason_expr = f"if(is_anomalous_price, '{ANOMALY_REASON}', NULL)"
    return with_columns(flagged, anomaly_reason=reason_expr).drop(
        "lower_bound", "upper_bound"
    )


def peer_mean_prices(sales: DataFrame, run_keys: Sequence[str] = ()) -> DataFrame:
    """Compute `sale_count`, `mean_price` and its `price_code` by calendar month, town and flat type."""
    priced_sales = sales.where(is_positive("resale_price")).dropna(
        subset=MONTHLY_PEER_KEYS
    )
    means = aggregate(
        with_columns(priced_sales, month_date="trunc(month_date, 'month')"),
        [*run_keys, *MONTHLY_PEER_KEYS],
        sale_count="count(*)",
        mean_price="avg(resale_price)",
    )
    return with_columns(means, price_code=price_code("mean_price"))


def peer_prices(
    sales: DataFrame, run_keys: Sequence[str] = (), *, reused: bool = False
) -> Lookup:
    """Build the lookup of `peer_mean_prices` used by `with_identifier`."""
    keys = [*run_keys, *MONTHLY_PEER_KEYS]
    means = peer_mean_prices(sales, run_keys).withColumnRenamed(
        "mean_price", "peer_mean_price"
    )
    return LongTailLookup(
        means, keys, "sale_count", store=reused, never_null=MONTHLY_PEER_KEYS
    )


def with_identifier(sales: DataFrame, peer_lookup: Lookup | None = None) -> DataFrame:
    """Add `resale_identifier` and the `peer_mean_price` it is derived from. Identifiers are not unique."""
    peer_lookup = peer_lookup or peer_prices(sales)
    rows = peer_lookup.join(
        sales,
        on=[
            "trunc(month_date, 'month')" if key == "month_date" else key
            for key in peer_lookup.keys
        ],
    )
    identifier_expr = resale_identifier("block", "price_code", "month_date", "town")
    return with_columns(rows, resale_identifier=identifier_expr).drop("price_code")


def identifier_bitmaps(rows: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Encode identifiers as bits in the `_blocks` bitmap, with each bitmap's input row count in `copies`.

    Up to 64 identifiers that differ only in block code share a row, which keeps the deduplication shuffle small.
    """
    block_code = "int(substr(resale_identifier, 2, 3))"
    keys = [
        *per,
        "substr(resale_identifier, 5) AS _ending",
        f"{block_code} div 64 AS _word",
    ]
    return aggregate(
        rows,
        keys,
        _blocks=f"bit_or(shiftleft(1L, {block_code} % 64))",
        copies="count(*)",
    )


def distinct_identifiers(rows: DataFrame) -> DataFrame:
    """Return the distinct values of `resale_identifier`."""
    set_bits_expr = (
        "explode_outer(filter(sequence(0, 63), place -> getbit(_blocks, place) = 1))"
    )
    identifier_expr = "concat('S', lpad(string(_word * 64 + _bit), 3, '0'), _ending) AS resale_identifier"
    # Repartition explicitly: the bitmaps are so small that Spark would otherwise explode them in very few tasks.
    num_partitions = estimate_task_count(rows.sparkSession, largest_input_bytes(rows))
    return with_columns(
        identifier_bitmaps(rows).repartition(num_partitions, "_ending"),
        _bit=set_bits_expr,
    ).selectExpr(identifier_expr)


def with_hash(rows: DataFrame, hash_of: HashFunction | None = None) -> DataFrame:
    """Add `hashed_resale_identifier`. Its source columns remain in the row, so this is not anonymization."""
    return with_columns(
        rows, hashed_resale_identifier=(hash_of or identifier_hash)("resale_identifier")
    )


def require_distinct_hashes(
    rows: DataFrame, hash_of: HashFunction | None = None, *, each_once: bool = False
) -> DataFrame:
    """Return `rows` unchanged, or raise `HashCollisionError` if `with_hash` maps two identifiers to the same hash.

    Distinct fingerprints imply distinct hashes, so the full hashes are shuffled only if fingerprints collide.
    Set `each_once` to skip a shuffle when the identifiers are already deduplicated.
    """
    hashed = with_hash(
        rows if each_once else rows.selectExpr("resale_identifier").distinct(), hash_of
    )
    for hash_expr in (
        fingerprint("hashed_resale_identifier"),
        "hashed_resale_identifier",
    ):
        counts = aggregate(
            hashed,
            [],
            clear="count(resale_identifier)",
            hashes=f"count(DISTINCT {hash_expr})",
        )
        identifier_count, hash_count = counts.first()
        if identifier_count == hash_count:
            return rows
    raise HashCollisionError(identifier_count, hash_count)


class HashCollisionError(RuntimeError):
    """Raised when distinct identifiers produce the same hash."""

    def __init__(self, identifiers: int, hashes: int) -> None:
        super().__init__(
            f"{identifiers} distinct identifiers gave {hashes} distinct hashes"
        )
        self.identifiers = identifiers
        self.hashes = hashes
