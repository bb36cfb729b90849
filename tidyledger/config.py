"""Configuration for a cleaning run."""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace
from datetime import date, datetime


def _parse_month_start(month: str) -> date:
    return datetime.strptime(month, "%Y-%m").date()


@dataclass(frozen=True)
class RunConfig:
    """The date range and validation thresholds for a run.

    The period runs from `start_month` to `end_month`, inclusive. A town, flat type or model is
    valid if it occurs at least `minimum_category_frequency` times. A price is an outlier if it lies
    more than `anomaly_iqr_multiplier` interquartile ranges outside its peer group's quartiles.
    Leases last `lease_years`, and the remaining lease is calculated as of `as_of_date`.
    """

    start_month: str = "2012-01"
    end_month: str = "2016-12"
    lease_years: int = 99
    minimum_category_frequency: int = 2
    anomaly_iqr_multiplier: float = 1.5
    as_of_date: date = field(default_factory=date.today)

    def __post_init__(self) -> None:
        if _parse_month_start(self.start_month) > _parse_month_start(self.end_month):
            raise ValueError(
                f"The period {self.start_month} to {self.end_month} ends before it starts"
            )
        if not math.isfinite(self.anomaly_iqr_multiplier):
            raise ValueError("anomaly_iqr_multiplier must be a finite number")


@dataclass(frozen=True)
class RunExpressions:
    """Run parameters as SQL expressions, so one query plan can execute many independent runs.

    `run_keys` lists the columns that identify a run; every stage includes them in its grouping and
    join keys. Each parameter is a literal, or one of those columns if it varies between runs.
    """

    first_month: str
    last_month: str
    lease_years: str
    minimum_category_frequency: str
    anomaly_iqr_multiplier: str
    as_of_date: str
    run_keys: tuple[str, ...] = ()

    @classmethod
    def of(cls, config: RunConfig | RunExpressions) -> RunExpressions:
        """Convert `config` to expressions for a single run. A `RunExpressions` is returned unchanged."""
        if isinstance(config, RunExpressions):
            return config
        return cls(
            first_month=f"DATE '{_parse_month_start(config.start_month)}'",
            last_month=f"DATE '{_parse_month_start(config.end_month)}'",
            lease_years=f"{config.lease_years:d}",
            minimum_category_frequency=f"{config.minimum_category_frequency:d}",
            anomaly_iqr_multiplier=f"{float(config.anomaly_iqr_multiplier)!r}D",
            as_of_date=f"DATE '{config.as_of_date.isoformat()}'",
        )

    def per(self, *run_keys: str) -> RunExpressions:
        """Return a copy that treats each distinct value of `run_keys` as a separate run."""
        return replace(self, run_keys=run_keys)

    def covers(self, month_date: str) -> str:
        """Return a SQL predicate for whether `month_date` is within the period; null for a null month."""
        return f"({month_date} BETWEEN {self.first_month} AND {self.last_month})"


Config = RunConfig | RunExpressions
