"""Impute a flat's model from the most similar labelled flats."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidyledger.analytics.sales import BUILDING_KEYS
from tidyledger.operators.frames import aggregate, comma_join, row_hash, with_columns
from tidyledger.operators.lookup import lookup

# Match keys, ordered from most specific to a global fallback. A building has one design per
# flat type, and designs correlate with the construction period.
_CONTEXT_KEYS = (
    (*BUILDING_KEYS, "flat_type"),
    ("town", "block", "flat_type", "lease_commence_date"),
    ("flat_type", "lease_commence_date"),
    BUILDING_KEYS,
    ("flat_type",),
    ("true",),
)


def impute_flat_models(labelled: DataFrame, targets: DataFrame) -> DataFrame:
    """Return `txn_id`, `actual_model` and `predicted_model` per row of `targets`, or no rows if `labelled` is empty.

    The prediction is the most frequent upper-cased `flat_model` in the most specific context that the
    row shares with any labelled row. The predictor is just a frequency table, so it can be any size.
    """
    label_counts = aggregate(
        _explode_contexts(labelled),
        ["context", "actual_model AS label"],
        votes="count(*)",
    )
    context_modes = aggregate(
        label_counts, ["context"], label="min_by(label, struct(-votes, label))"
    )
    candidates = lookup(_explode_contexts(targets), context_modes, ["context"], "inner")
    return aggregate(
        candidates,
        ["txn_id", "actual_model"],
        predicted_model="min_by(label, vagueness)",
    )


def _explode_contexts(df: DataFrame) -> DataFrame:
    hash_exprs = (
        f"if({' AND '.join(f'{name} IS NOT NULL' for name in columns)}, {row_hash(columns, seed)}, NULL)"
        for seed, columns in enumerate(_CONTEXT_KEYS)
    )
    contexts = with_columns(df, actual_model="upper(flat_model)").selectExpr(
        "txn_id",
        "actual_model",
        f"posexplode(array({comma_join(hash_exprs)})) AS (vagueness, context)",
    )
    return contexts.where("context IS NOT NULL")
