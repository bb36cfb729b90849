"""Streaming jobs for delivered records.

Exact duplicates are counted once, and results are independent of arrival order and micro-batch boundaries.
Categories and price bounds are static lookups from the last batch run and are not updated by the stream.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidyledger.config import RunConfig
from tidyledger.functions.text import category_value, literals
from tidyledger.operators.frames import aggregate, comma_join, melt
from tidyledger.operators.lookup import Lookup, lookup
from tidyledger.operators.outliers import is_high, is_low
from tidyledger.operators.survivorship import top_n_per_key
from tidyledger.plans import stages
from tidyledger.plans.deliveries import (
    DELIVERY_ORDER,
    IS_ACCEPTED,
    daily_failures,
    with_outcome,
    without_repeats,
)
from tidyledger.schema import (
    DOMAIN_FIELDS,
    LINEAGE_COLUMNS,
    MONTHLY_PEER_KEYS,
    SALE_KEY,
    YEARLY_PEER_KEYS,
)
from tidyledger.session import run_concurrently
from tidyledger.sinks.batches import BatchTable, KeyedTable
from tidyledger.storage import materialize
from tidyledger.streaming.job import StreamJob


class _ValidatedStreamJob(StreamJob):
    """Base class for jobs on validated deliveries. `categories` holds the values accepted by the last batch run."""

    def __init__(
        self, spark: SparkSession, path: str, categories: Lookup, config: RunConfig
    ) -> None:
        super().__init__(spark, path)
        self.categories, self.config = categories, config

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_outcome(stream_df, self.categories, self.config)


class QuarantineJob(_ValidatedStreamJob):
    """Route each delivered record to `accepted`, `quarantined` or `skipped`."""

    def __init__(
        self, spark: SparkSession, path: str, categories: Lookup, config: RunConfig
    ) -> None:
        super().__init__(spark, path, categories, config)
        self.accepted = BatchTable(spark, f"{path}/accepted")
        self.quarantined = BatchTable(spark, f"{path}/quarantined")
        self.skipped = BatchTable(spark, f"{path}/skipped")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df, "micro-batch")
        sinks = {
            "ACCEPTED": self.accepted,
            "FAILED": self.quarantined,
            "SKIPPED": self.skipped,
        }
        writes = [
            partial(sink.write, batch_id, batch_df.where(f"outcome = '{name}'"))
            for name, sink in sinks.items()
        ]
        run_concurrently(self.spark, writes)

    def read(self) -> DataFrame:
        """Return all records processed so far with their `outcome`."""
        return (
            self.accepted.read()
            .union(self.quarantined.read())
            .union(self.skipped.read())
        )


class HighestPriceJob(_ValidatedStreamJob):
    """Upsert each sale's highest-priced filing and its `filings` count into `winners`."""

    output_mode = "update"
    partition_by: tuple[str, ...] = ()

    def __init__(
        self, spark: SparkSession, path: str, categories: Lookup, config: RunConfig
    ) -> None:
        super().__init__(spark, path, categories, config)
        self.winners = KeyedTable(
            spark, f"{path}/winners", ["month_date", *SALE_KEY], self.partition_by
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        sales_df = aggregate(
            super().transform(stream_df).where(IS_ACCEPTED),
            self.winners.key,
            best=f"min(struct(-resale_price AS shortfall, {comma_join(DELIVERY_ORDER)}))",
            filings="count(*)",
        )
        filing_cols = (f"best.{name}" for name in (*LINEAGE_COLUMNS, "published_at"))
        return sales_df.selectExpr(
            *SALE_KEY,
            "-best.shortfall AS resale_price",
            *filing_cols,
            "filings",
            "month_date",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.winners.upsert(batch_id, batch_df)


class PeerMeanPriceJob(HighestPriceJob):
    """Extend `HighestPriceJob` to maintain `means`, the monthly peer mean prices used in the resale identifier.

    A superseded price must be retracted, which a second streaming aggregation cannot do. Instead, means
    for the affected peer groups are recomputed from `winners`, so rounding errors never accumulate.
    `winners` is partitioned by month, and each batch reads only the affected partitions.
    """

    partition_by = ("month_date",)

    def __init__(
        self, spark: SparkSession, path: str, categories: Lookup, config: RunConfig
    ) -> None:
        super().__init__(spark, path, categories, config)
        self.means = KeyedTable(spark, f"{path}/means", MONTHLY_PEER_KEYS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_keys_df = (
            self.winners.upsert(batch_id, batch_df)
            .selectExpr(*MONTHLY_PEER_KEYS)
            .distinct()
        )
        months = (
            aggregate(batch_keys_df, [], months="collect_set(string(month_date))")
            .first()
            .months
        )
        sales_df = self.winners.read(
            where=f"string(month_date) IN ({literals(months) or 'NULL'})"
        )
        self.means.upsert(
            batch_id,
            stages.peer_mean_prices(
                lookup(sales_df, batch_keys_df, MONTHLY_PEER_KEYS, "semi")
            ),
        )


class FailureRateAlertJob(_ValidatedStreamJob):
    """Maintain failure counts per UTC publication day in `days`, flagging failure rates above 1 / `one_in`."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        categories: Lookup,
        config: RunConfig,
        one_in: int = 5,
    ) -> None:
        super().__init__(spark, path, categories, config)
        self.one_in = one_in
        self.days = KeyedTable(spark, f"{path}/days", ["published_day"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return daily_failures(super().transform(stream_df), self.config, self.one_in)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.upsert(batch_id, batch_df)


class PriceScreeningJob(_ValidatedStreamJob):
    """Classify accepted filings against `bounds`, writing all results to `screened` and outliers to `review`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        categories: Lookup,
        config: RunConfig,
        bounds: Lookup,
    ) -> None:
        super().__init__(spark, path, categories, config)
        self.bounds = bounds
        self.screened = BatchTable(spark, f"{path}/screened")
        self.review = BatchTable(spark, f"{path}/review")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        sales_df = stages.with_unit_price(
            super().transform(stream_df).where(IS_ACCEPTED)
        )
        verdict = f"""CASE
            WHEN lower_bound IS NULL THEN 'NO_PEERS'
            WHEN {is_low("price_per_sqm")} THEN 'LOW'
            WHEN {is_high("price_per_sqm")} THEN 'HIGH'
            ELSE 'NORMAL'
        END"""
        return self.bounds.join(sales_df).selectExpr(
            *LINEAGE_COLUMNS,
            *YEARLY_PEER_KEYS,
            "price_per_sqm",
            "lower_bound",
            "upper_bound",
            f"{verdict} AS verdict",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        screened_df = self.screened.write(batch_id, batch_df)
        self.review.write(batch_id, screened_df.where("verdict IN ('LOW', 'HIGH')"))


class CategoryFrequencyJob(StreamJob):
    """Maintain each category's count and the time it reached the minimum frequency in `domains`.

    The only state needed per value is its count and earliest few publication timestamps. These
    partial aggregates are mergeable, so each batch reads only the state for the values it contains.
    """

    _KEY = ("column_name", "value")

    def __init__(self, spark: SparkSession, path: str, config: RunConfig) -> None:
        super().__init__(spark, path)
        self.needed = max(config.minimum_category_frequency, 1)
        self.domains = KeyedTable(spark, f"{path}/domains", self._KEY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return without_repeats(stream_df.selectExpr(*DELIVERY_ORDER, *DOMAIN_FIELDS))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        values_df = melt(
            batch_df,
            {name: category_value(name) for name in DOMAIN_FIELDS},
            keep=["published_at"],
        )
        counts_df = aggregate(
            values_df, [*self._KEY, "published_at"], row_count="count(*)"
        ).where("value IS NOT NULL")
        timestamps_expr = f"array_repeat(published_at, int(least(row_count, {self.needed}))) AS earliest"
        state_df = materialize(
            counts_df.selectExpr(*self._KEY, "row_count", timestamps_expr),
            "micro-batch",
        )
        if self.domains.changes.batch_ids(before=batch_id):
            batch_keys_df = state_df.selectExpr(*self._KEY).distinct()
            state_df = state_df.union(
                lookup(
                    self.domains.read(before=batch_id), batch_keys_df, self._KEY, "semi"
                )
            )
        timestamps_df = state_df.selectExpr(*self._KEY, "explode(earliest) AS moment")
        first_timestamps_df = top_n_per_key(
            timestamps_df, self._KEY, ["moment"], self.needed
        )
        earliest_df = aggregate(
            first_timestamps_df, self._KEY, earliest="sort_array(collect_list(moment))"
        )
        totals_df = aggregate(state_df, self._KEY, row_count="sum(row_count)")
        self.domains.upsert(batch_id, lookup(totals_df, earliest_df, self._KEY))

    def read(self) -> DataFrame:
        """Return every value with its `row_count`, `first_seen`, `in_domain` and `in_domain_since`."""
        return self.domains.read().selectExpr(
            *self._KEY,
            "row_count",
            "earliest[0] AS first_seen",
            f"row_count >= {self.needed} AS in_domain",
            f"get(earliest, {self.needed - 1}) AS in_domain_since",
        )
