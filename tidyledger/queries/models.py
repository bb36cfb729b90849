"""Models fitted to `flat_transactions`. Predictive models are trained on the years before `HOLDOUT_START_YEAR`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyledger.analytics import towns, valuation
from tidyledger.analytics.imputation import impute_flat_models
from tidyledger.analytics.segments import segment_buildings
from tidyledger.queries.common import resolve_output_dir, load_sales, load_transactions

HOLDOUT_START_YEAR = 2017


def price_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a price model on pre-holdout sales, then predict prices for the holdout set."""
    model_path = f"{resolve_output_dir(spark, output_dir)}/price_model"
    predictions = valuation.value_later_sales(
        load_sales(spark, data_dir), HOLDOUT_START_YEAR, model_path
    )
    return predictions.selectExpr("txn_id", "resale_price", "predicted_price")


def model_based_price_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers after controlling for location, time, size, storey and age."""
    return valuation.flag_price_outliers(load_sales(spark, data_dir))


def town_price_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of area, storey, age and time on prices in each town."""
    return towns.fit_price_coefficients(load_sales(spark, data_dir))


def town_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each town's median price per square metre over a twelve-month horizon."""
    return towns.forecast_unit_prices(load_sales(spark, data_dir), HOLDOUT_START_YEAR)


def flat_model_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the flat model for rows that lack one or are in the holdout set, alongside the original value."""
    transactions = load_transactions(spark, data_dir)
    training_filter = f"flat_model IS NOT NULL AND nvl(year(month_date) < {HOLDOUT_START_YEAR}, false)"
    return impute_flat_models(
        transactions.where(training_filter),
        transactions.where(f"NOT ({training_filter})"),
    )


def block_market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buildings into six market segments by price level, flat size and age."""
    return segment_buildings(load_sales(spark, data_dir))
