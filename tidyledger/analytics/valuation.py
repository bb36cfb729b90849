"""A hedonic price model and model-based outlier detection. Both take the output of `get_valid_sales`."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession

from tidyledger.analytics.sales import BUILDING_KEYS, HAS_PLAUSIBLE_LEASE
from tidyledger.functions.numbers import clamp, finite_exp
from tidyledger.functions.storeys import middle_floor
from tidyledger.operators.frames import (
    aggregate,
    comma_join,
    melt,
    row_hash,
    union_all,
    with_columns,
)
from tidyledger.operators.lookup import Lookup, lookup
from tidyledger.operators.outliers import is_outlier, quartiles, with_bounds
from tidyledger.operators.quantiles import Quantile, summarize
from tidyledger.operators.sizing import spread
from tidyledger.session import run_concurrently
from tidyledger.storage import materialize, read_json, write_json

_CATEGORICAL_FEATURES = {
    "town_name": "town",
    "type_name": "flat_type",
    "model_name": "upper(flat_model)",
}
_NUMERIC_FEATURES = {
    "storey": middle_floor("storey_range"),
    "storey_unknown": f"double({middle_floor('storey_range')} IS NULL)",
    "age": f"if({HAS_PLAUSIBLE_LEASE}, double(least(year - lease_commence_date, 150)), NULL)",
    "age_unknown": f"if({HAS_PLAUSIBLE_LEASE}, 0D, 1D)",
}
# These have no natural bounds, so one typo could distort the whole fit. They are winsorized
# at the `_TAIL_QUANTILE` and `1 - _TAIL_QUANTILE` quantiles of the training data.
_UNBOUNDED_VARIABLES = {
    "log_area": "ln(floor_area_sqm)",
    "years": "sale_month / 12 - 2000",
    "label": "ln(resale_price) - ln(floor_area_sqm)",
}
_TAIL_QUANTILE = 0.01
_MAX_EXTRAPOLATION_YEARS = 3
# Feature hashing keeps the model size fixed even when dirty data inflates category cardinality.
_NUM_HASH_FEATURES = 512

# Grouping keys for the premiums added to the regression's prediction.
_PREMIUM_GROUP_KEYS = {
    "season": ("town", "year"),
    "street": BUILDING_KEYS[:2],
    "building": BUILDING_KEYS,
}
# Number of pseudo-observations used to shrink a group's premium towards its prior.
_PRIOR_SAMPLE_SIZE = 2
# Log-price residuals are clipped to this magnitude so a mistyped price cannot dominate its building's premium.
_MAX_RESIDUAL = 0.25


@dataclass(frozen=True)
class PriceModel:
    """A linear model of log price per square metre on a flat's features, plus per-group premiums.

    The regression is solved from its normal equations in one pass. There are too many streets and
    buildings to fit as coefficients, so their premiums are mean `residuals`, stored as a lookup table.
    """

    regression: GeneralizedLinearRegressionModel
    residuals: DataFrame
    ranges: dict[str, list[float]]

    @classmethod
    def fit(cls, sales: DataFrame) -> PriceModel:
        """Fit the model. `sales` must contain at least one row."""
        clip_bounds = _compute_clip_bounds(sales)
        train_df = _with_features(sales, clip_bounds)
        # Equivalent to `LinearRegression`, but avoids its extra scan to compute a training summary.
        regression = GeneralizedLinearRegression(
            family="gaussian", regParam=1e-4, aggregationDepth=4
        ).fit(train_df)
        residuals = regression.transform(train_df).selectExpr(
            f"{clamp('label - prediction', -_MAX_RESIDUAL, _MAX_RESIDUAL)} AS residual",
            f"explode(array({comma_join(map(row_hash, _PREMIUM_GROUP_KEYS.values()))})) AS group_hash",
        )
        residual_totals = aggregate(
            residuals, ["group_hash"], total="sum(residual)", sales="count(*)"
        )
        return cls(regression, residual_totals, clip_bounds)

    def save(self, path: str) -> None:
        """Save the model under `path`."""
        write_tasks = [
            partial(self.regression.write().overwrite().save, f"{path}/regression"),
            partial(
                self.residuals.write.mode("overwrite").parquet, f"{path}/residuals"
            ),
            partial(
                write_json,
                self.residuals.sparkSession,
                f"{path}/ranges.json",
                self.ranges,
            ),
        ]
        run_concurrently(self.residuals.sparkSession, write_tasks)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceModel:
        """Load the model saved under `path`."""
        regression = GeneralizedLinearRegressionModel.load(f"{path}/regression")
        return cls(
            regression,
            spark.read.parquet(f"{path}/residuals"),
            read_json(spark, f"{path}/ranges.json"),
        )

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add a finite, positive `predicted_price`. Null and unseen values contribute no premium."""
        predictions = self.regression.transform(
            _with_features(sales, self.ranges)
        ).selectExpr(*sales.columns, "prediction")
        residual_lookup = Lookup(
            self.residuals, ["group_hash"], never_null=["group_hash"]
        )
        for name, group_keys in _PREMIUM_GROUP_KEYS.items():
            # The building premium is shrunk towards the street premium, so it already includes it.
            prior = "street_premium" if name == "building" else "0"
            premium = f"nvl((total + {_PRIOR_SAMPLE_SIZE} * {prior}) / (sales + {_PRIOR_SAMPLE_SIZE}), {prior})"
            predictions = residual_lookup.join(predictions, on=[row_hash(group_keys)])
            predictions = with_columns(
                predictions, **{f"{name}_premium": premium}
            ).drop("total", "sales")
        log_price = (
            "prediction + season_premium + building_premium + ln(floor_area_sqm)"
        )
        return predictions.selectExpr(
            *sales.columns, f"{finite_exp(log_price)} AS predicted_price"
        )


def _compute_clip_bounds(sales: DataFrame) -> dict[str, list[float]]:
    quantiles = {
        "low": Quantile("value", _TAIL_QUANTILE),
        "high": Quantile("value", 1 - _TAIL_QUANTILE),
    }
    bounds = summarize(
        melt(sales, _UNBOUNDED_VARIABLES), ["column_name"], **quantiles
    ).collect()
    return {
        name: [low, high + (_MAX_EXTRAPOLATION_YEARS if name == "years" else 0)]
        for name, low, high in bounds
    }


def _with_features(sales: DataFrame, clip_bounds: dict[str, list[float]]) -> DataFrame:
    """Add the regression's `features` and `label` columns."""
    clipped_exprs = {
        name: clamp(expr, *clip_bounds[name])
        for name, expr in _UNBOUNDED_VARIABLES.items()
    }
    columns = _CATEGORICAL_FEATURES | _NUMERIC_FEATURES | clipped_exprs
    input_columns = [name for name in columns if name != "label"]
    hasher = FeatureHasher(
        inputCols=input_columns, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hasher.transform(with_columns(spread(sales, "txn_id"), **columns))


def value_later_sales(sales: DataFrame, cutoff_year: int, model_path: str) -> DataFrame:
    """Train on the sales before `cutoff_year`, save the model, and score the remaining sales with the saved model."""
    train_df = sales.where(f"year < {cutoff_year}")
    test_df = sales.where(f"year >= {cutoff_year}")
    if train_df.isEmpty():
        return with_columns(train_df, predicted_price="double(NULL)")
    PriceModel.fit(train_df).save(model_path)
    return PriceModel.load(sales.sparkSession, model_path).predict(test_df)


def value_out_of_fold(sales: DataFrame, num_folds: int = 3) -> DataFrame:
    """Score each fold with a model trained on the other folds. Return no rows if there are fewer than two sales."""
    min_id, max_id = aggregate(
        sales, [], first="min(txn_id)", last="max(txn_id)"
    ).first()
    if min_id == max_id:
        return with_columns(sales.where("false"), predicted_price="double(NULL)")
    # Pin two sales to different folds so that no training set is empty.
    fold_expr = f"CASE txn_id WHEN {min_id} THEN 0 WHEN {max_id} THEN 1 ELSE pmod(xxhash64(txn_id), {num_folds}) END"

    def score_fold(fold: int) -> DataFrame:
        return PriceModel.fit(sales.where(f"{fold_expr} <> {fold}")).predict(
            sales.where(f"{fold_expr} = {fold}")
        )

    return union_all(
        run_concurrently(
            sales.sparkSession,
            [partial(score_fold, index) for index in range(num_folds)],
        )
    )


def flag_price_outliers(sales: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Flag outliers by applying the IQR rule to the ratio of actual price to out-of-fold predicted price."""
    ratios = value_out_of_fold(sales).selectExpr(
        "txn_id",
        "resale_price",
        "predicted_price AS expected_price",
        "resale_price / predicted_price AS price_ratio",
        "'all' AS market",
    )
    ratios = materialize(ratios, "ratios")
    bounds = with_bounds(
        summarize(ratios, ["market"], **quartiles("price_ratio")), iqr_multiplier
    )
    return lookup(ratios, bounds, ["market"]).selectExpr(
        "txn_id",
        "resale_price",
        "expected_price",
        "price_ratio",
        f"{is_outlier('price_ratio')} AS needs_review",
    )
