"""Output zones of a pipeline run, derived from a single ledger table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from tidyledger.config import Config, RunExpressions
from tidyledger.operators.lookup import Lookup
from tidyledger.operators.sizing import is_small
from tidyledger.plans import stages
from tidyledger.plans.stages import IS_DUPLICATE, IS_FAILED, IS_INVALID, IS_KEPT
from tidyledger.schema import (
    LEASE_COLUMNS,
    ORIGIN_COLUMNS,
    STAGED_COLUMNS,
    STANDARDIZED_COLUMNS,
)
from tidyledger.session import run_concurrently
from tidyledger.storage import (
    COMPRESSION_OPTIONS,
    COMPRESSED_SMALL_FILE_OPTIONS,
    materialize,
)

_CLEANED_COLUMNS = (
    *STANDARDIZED_COLUMNS,
    *LEASE_COLUMNS,
    "price_per_sqm",
    "year",
    "is_anomalous_price",
    "anomaly_reason",
)


class Zones:
    """All tables that the pipeline derives from a staging master.

    The ledger is the standardized master with a `failure_reason` for each row, built with as few
    full-row shuffles as possible. Peer group statistics are aggregated from a few of its columns and
    joined back as lookups, so every zone is a filter and projection of the ledger. Each table is
    computed lazily, when a zone first needs it.
    """

    def __init__(
        self,
        master: DataFrame,
        config: Config,
        category_lookup: Lookup | None = None,
        *,
        reused: bool = False,
        by_month: bool = False,
        hash_of: stages.HashFunction | None = None,
    ) -> None:
        """`category_lookup` overrides the category domains derived from `master`, and `hash_of` overrides SHA-256.

        Set `reused` when multiple actions will read the zones, as in a full run. `by_month` also
        clusters the ledger by month, which prepares all zones for a partitioned or compressed write.
        """
        self.terms = RunExpressions.of(config)
        self._hash_of = hash_of
        self._accepted = category_lookup
        self._reused = reused or by_month
        self._by_month = by_month
        self._trailing = [
            *(name for name in ORIGIN_COLUMNS if name in master.columns),
            *self.terms.run_keys,
        ]
        self.staging = self._arranged(master, STAGED_COLUMNS)

    def _arranged(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        return rows.selectExpr(*columns, *self._trailing)

    def _marked_by(self, mark_duplicates_fn: Callable[..., DataFrame]) -> DataFrame:
        # Duplicates always share a month. Adding it to the key avoids reshuffling rows already partitioned by month.
        validated = stages.validate(self.staging, self.terms, self._accepted)
        return mark_duplicates_fn(
            validated, within=[*self.terms.run_keys, "month_date"]
        )

    @cached_property
    def _ledger_plan(self) -> DataFrame:
        return self._marked_by(stages.mark_rare_duplicates)

    @cached_property
    def _stored_ledger(self) -> DataFrame:
        # A small master has already been repartitioned by month.
        if self._by_month and not is_small(self.staging):
            return materialize(
                self._marked_by(stages.mark_duplicates_by_month),
                "ledger",
                **COMPRESSION_OPTIONS,
            )
        return materialize(self._ledger_plan, "ledger", **COMPRESSED_SMALL_FILE_OPTIONS)

    @property
    def ledger(self) -> DataFrame:
        """All staged rows, standardized, with a `failure_reason` that is null for retained rows."""
        return self._stored_ledger if self._reused else self._ledger_plan

    @cached_property
    def sales(self) -> DataFrame:
        """Valid, deduplicated rows."""
        return self._stored_ledger.where(IS_KEPT).drop("failure_reason")

    @cached_property
    def price_bounds(self) -> Lookup:
        """Unit price outlier bounds by year, town and flat type."""
        return stages.price_bounds(self.sales, self.terms, reused=self._reused)

    @cached_property
    def peer_prices(self) -> Lookup:
        """Mean prices by month, town and flat type."""
        return stages.peer_prices(self.sales, self.terms.run_keys, reused=self._reused)

    def _prepare_peers(self) -> None:
        """Precompute both peer group lookups concurrently for zones that need both."""
        run_concurrently(
            self.sales.sparkSession,
            [lambda: self.price_bounds, lambda: self.peer_prices],
        )

    @cached_property
    def invalid(self) -> DataFrame:
        """Rows that fail a validation rule."""
        return self._arranged(
            self.ledger.where(IS_INVALID), [*STANDARDIZED_COLUMNS, "failure_reason"]
        )

    @cached_property
    def duplicates(self) -> DataFrame:
        """Valid rows rejected as duplicates of another record for the same sale."""
        rows = stages.with_remaining_lease(self.ledger.where(IS_DUPLICATE), self.terms)
        return self._arranged(
            rows, [*STANDARDIZED_COLUMNS, *LEASE_COLUMNS, "failure_reason"]
        )

    @cached_property
    def failed(self) -> DataFrame:
        """Invalid and duplicate rows. The remaining lease is recomputed for duplicates only."""
        rows = stages.with_remaining_lease(
            self.ledger.where(IS_FAILED), self.terms, only=IS_DUPLICATE
        )
        return self._arranged(
            rows, [*STANDARDIZED_COLUMNS, "failure_reason", *LEASE_COLUMNS]
        )

    @cached_property
    def cleaned(self) -> DataFrame:
        """Sales with their remaining lease and price outlier flags."""
        rows = stages.flag_prices(
            stages.with_remaining_lease(self.sales, self.terms),
            self.terms,
            self.price_bounds,
        )
        return self.price_bounds.once(self._arranged(rows, _CLEANED_COLUMNS))

    @cached_property
    def review(self) -> DataFrame:
        """Sales flagged as price outliers. These also remain in the cleaned zone."""
        return self.cleaned.where("is_anomalous_price")

    @cached_property
    def identified(self) -> DataFrame:
        """Sales with the identifier and its hash but no outlier flags, for reports that do not need quartiles."""
        return stages.with_hash(
            stages.with_identifier(self.sales, self.peer_prices), self._hash_of
        )

    @cached_property
    def identifiers(self) -> DataFrame:
        """Distinct values of `resale_identifier`."""
        identifier_inputs = self.sales.selectExpr("block", *self.peer_prices.keys)
        return stages.distinct_identifiers(
            stages.with_identifier(identifier_inputs, self.peer_prices)
        )

    def require_distinct_hashes(self) -> Zones:
        """Return `self`, or raise `HashCollisionError` if distinct identifiers produce the same hash."""
        self._prepare_peers()
        stages.require_distinct_hashes(self.identifiers, self._hash_of, each_once=True)
        return self

    @cached_property
    def transformed(self) -> DataFrame:
        """The cleaned zone with the resale identifier."""
        self._prepare_peers()
        rows = stages.with_identifier(self.cleaned, self.peer_prices)
        return self.peer_prices.once(
            self._arranged(rows, [*_CLEANED_COLUMNS, "resale_identifier"])
        )

    @cached_property
    def hashed(self) -> DataFrame:
        """The cleaned zone with the hashed identifier instead of the plaintext identifier."""
        rows = stages.with_hash(self.transformed, self._hash_of)
        return self._arranged(rows, [*_CLEANED_COLUMNS, "hashed_resale_identifier"])

    @cached_property
    def outputs(self) -> dict[str, DataFrame]:
        """The six zones that a run writes, keyed by name."""
        self._prepare_peers()
        return {
            "staging": self.staging,
            "cleaned": self.cleaned,
            "failed": self.failed,
            "review": self.review,
            "transformed": self.transformed,
            "hashed": self.hashed,
        }
