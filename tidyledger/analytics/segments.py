"""Cluster buildings into market segments that serve as peer groups across towns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyledger.analytics.sales import BUILDING_KEYS, HAS_PLAUSIBLE_LEASE
from tidyledger.operators.frames import aggregate, comma_join, with_columns
from tidyledger.operators.quantiles import median, summarize
from tidyledger.storage import materialize

_FEATURE_EXPRS = (
    "least(greatest(ln(median_price_per_sqm), -750), 750)",
    "ln(median_area)",
    "median_lease_year",
)


def segment_buildings(
    sales: DataFrame, num_segments: int = 6, minimum_sales: int = 3, seed: int = 0
) -> DataFrame:
    """Cluster the buildings from `get_valid_sales` by k-means on standardized unit price, floor area and lease year."""
    buildings = summarize(
        sales.where(HAS_PLAUSIBLE_LEASE).dropna(subset=BUILDING_KEYS),
        BUILDING_KEYS,
        sale_count="count(*)",
        median_price_per_sqm=median("price_per_sqm"),
        median_area=median("floor_area_sqm"),
        median_lease_year=median("lease_commence_date"),
    )
    buildings = materialize(
        buildings.where(f"sale_count >= {minimum_sales}"), "buildings"
    )
    scales = comma_join(
        f"struct(avg({expr}) AS mean, if(min({expr}) < max({expr}), stddev_pop({expr}), 0) AS spread)"
        for expr in _FEATURE_EXPRS
    )
    scales = aggregate(buildings, [], scales=f"array({scales})").first().scales
    if not any(scale.spread for scale in scales):
        return with_columns(buildings, segment="0")

    scaled_exprs = (
        f"({expr} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for expr, (mean, stddev) in zip(_FEATURE_EXPRS, scales)
    )
    features_df = buildings.withColumn(
        "features", array_to_vector(F.expr(f"array({comma_join(scaled_exprs)})"))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=30, tol=0.02, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
