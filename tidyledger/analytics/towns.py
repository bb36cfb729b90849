"""Per-town regressions fitted from aggregates. Both take the output of `get_valid_sales`."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tidyledger.analytics.sales import HAS_PLAUSIBLE_LEASE
from tidyledger.functions.months import month_start
from tidyledger.functions.numbers import clamp, finite_exp
from tidyledger.functions.storeys import middle_floor
from tidyledger.operators.frames import aggregate, comma_join, with_columns
from tidyledger.operators.quantiles import median, summarize

_PRICE_FEATURES = {
    "log_area": "ln(floor_area_sqm)",
    "storey": middle_floor("storey_range"),
    "age": "double(year - lease_commence_date)",
    "time": "(sale_month - 2012 * 12) / 12",
}
# Features are treated as collinear when an eigenvalue of their correlation matrix is below this.
_COLLINEARITY_TOLERANCE = 1e-11
# Maximum deviation of a month's log price from the rolling median when forecasting.
_MAX_LOG_DEVIATION = 0.2


def fit_price_coefficients(sales: DataFrame, minimum_sales: int = 30) -> DataFrame:
    """Fit a per-town OLS regression of log price on log area, storey, age and years since 2012.

    The fit needs only means and covariances, which Spark aggregates in a numerically stable way,
    so each town reduces to one 4x4 linear system. Towns with collinear features are excluded.
    """
    columns = [*_PRICE_FEATURES, "log_price"]
    features_df = with_columns(
        sales.where(HAS_PLAUSIBLE_LEASE),
        **_PRICE_FEATURES,
        log_price="ln(resale_price)",
    )
    town_stats = aggregate(
        features_df.where("storey IS NOT NULL"),
        ["town"],
        sale_count="count(*)",
        varied=" AND ".join(f"min({name}) < max({name})" for name in _PRICE_FEATURES),
        means=f"array({comma_join(f'avg({name})' for name in columns)})",
        moments=f"array({comma_join(f'covar_pop({a}, {b})' for a, b in combinations_with_replacement(columns, 2))})",
    ).where(f"varied AND sale_count >= {minimum_sales}")

    @arrow_udf("array<double>")
    def solve(means: pa.Array, moments: pa.Array) -> pa.Array:
        return pa.array(
            map(_solve_least_squares, means.to_pylist(), moments.to_pylist()),
            pa.list_(pa.float64()),
        )

    output_columns = ["intercept", *(f"b_{name}" for name in _PRICE_FEATURES), "rmse"]
    fitted = town_stats.withColumn("fit", solve("means", "moments")).where(
        "fit IS NOT NULL"
    )
    return fitted.selectExpr(
        "town",
        "sale_count",
        *(f"fit[{index}] AS {name}" for index, name in enumerate(output_columns)),
    )


def _solve_least_squares(
    means: list[float], moments: list[float]
) -> list[float] | None:
    """Return the intercept, slopes and RMSE, or None for collinear features. The target is the last variable."""
    covariance = np.zeros((len(means), len(means)))
    covariance[np.triu_indices(len(means))] = moments
    covariance += np.triu(covariance, 1).T
    feature_cov = covariance[:-1, :-1]
    target_cov = covariance[:-1, -1]
    stddevs = np.sqrt(np.diag(feature_cov))
    if (
        not stddevs.all()
        or np.linalg.eigvalsh(feature_cov / np.outer(stddevs, stddevs))[0]
        < _COLLINEARITY_TOLERANCE
    ):
        return None
    slopes = np.linalg.solve(feature_cov, target_cov)
    return [
        means[-1] - slopes @ means[:-1],
        *slopes,
        np.sqrt(max(covariance[-1, -1] - slopes @ target_cov, 0)),
    ]


def forecast_unit_prices(
    sales: DataFrame, year: int, minimum_months: int = 36, half_life: int = 24
) -> DataFrame:
    """Forecast each town's median price per square metre for the months of `year`, from earlier years only.

    The forecast extrapolates a linear trend fitted to the log monthly medians. Months are weighted by
    sale count, halved for every `half_life` months before the town's latest. Values are clipped to a
    range around the rolling median, since one mistyped price can distort a month with few sales.
    """
    monthly_prices = summarize(
        sales.where(f"year < {year}"),
        ["town", "sale_month"],
        sales="count(*)",
        level=median("price_per_sqm"),
    )
    age_months = "max(sale_month) OVER (PARTITION BY town) - sale_month"
    rolling_window = (
        "PARTITION BY town ORDER BY sale_month ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING"
    )
    observations = with_columns(
        with_columns(
            monthly_prices, usual=f"percentile(ln(level), 0.5) OVER ({rolling_window})"
        ),
        x=f"double(sale_month - {year * 12})",
        y=f"usual + {clamp('ln(level) - usual', -_MAX_LOG_DEVIATION, _MAX_LOG_DEVIATION)}",
        weight=f"sales * power(0.5, ({age_months}) / {half_life})",
    )
    mean_terms = {"mean_x": "x", "mean_y": "y", "mean_xx": "x * x", "mean_xy": "x * y"}
    town_stats = aggregate(
        observations,
        ["town"],
        history_months="int(count(*))",
        **{
            name: f"sum(weight * {term}) / sum(weight)"
            for name, term in mean_terms.items()
        },
    ).where(f"history_months >= {minimum_months}")
    slope = "nvl(try_divide(mean_xy - mean_x * mean_y, mean_xx - mean_x * mean_x), 0)"
    return town_stats.selectExpr("*", "explode(sequence(0, 11)) AS ahead").selectExpr(
        "town",
        f"{month_start(f'{year * 12} + ahead')} AS month_date",
        "history_months",
        f"{finite_exp(f'mean_y + {slope} * (ahead - mean_x)')} AS forecast_price_per_sqm",
    )
