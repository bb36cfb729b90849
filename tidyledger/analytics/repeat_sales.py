"""Repeat-sales price index, based on comparable flats that sold more than once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidyledger.analytics.sales import FLAT_PROFILE_KEYS
from tidyledger.functions.months import month_number, month_start
from tidyledger.operators.frames import (
    aggregate,
    aggregate_by_sorting,
    prepend_key_hash,
    comma_join,
    with_columns,
)


def build_sale_pairs(sales: DataFrame) -> DataFrame:
    """Pair each flat profile's highest-priced sale in a month with that of its previous month with a sale.

    Sales are reduced to one per profile and month first, which keeps window partitions small even for skewed keys.
    """
    monthly_sales = aggregate_by_sorting(
        sales.dropna(subset=FLAT_PROFILE_KEYS),
        [*FLAT_PROFILE_KEYS, "sale_month"],
        txn_id="min_by(txn_id, struct(-resale_price, txn_id))",
        price="max(resale_price)",
    )
    window_spec = f"PARTITION BY {comma_join(prepend_key_hash(FLAT_PROFILE_KEYS))} ORDER BY sale_month"
    return (
        with_columns(
            monthly_sales,
            earlier=f"lag(struct(txn_id, sale_month, price)) OVER ({window_spec})",
        )
        .where("earlier IS NOT NULL")
        .selectExpr(
            "txn_id",
            "earlier.txn_id AS previous_txn_id",
            "town",
            f"{month_start('sale_month')} AS month_date",
            f"{month_start('earlier.sale_month')} AS previous_month_date",
            "sale_month - earlier.sale_month AS months_between",
            "price / earlier.price AS price_ratio",
        )
    )


def price_index(pairs: DataFrame) -> DataFrame:
    """Fit a monthly price index to the output of `build_sale_pairs` by least squares (Bailey, Muth and Nourse, 1963).

    The index is 100 in the first month. The fit needs only a count and a sum per pair of months, so
    the linear system, solved in a single task, scales with the number of months rather than sales.
    """
    links = aggregate(
        pairs,
        [
            f"{month_number('previous_month_date')} AS earlier",
            f"{month_number('month_date')} AS later",
        ],
        pairs="count(*)",
        growth="sum(ln(price_ratio))",
    )
    levels = links.groupBy().applyInArrow(
        _fit_index_levels, "sale_month int, pair_count bigint, level double"
    )
    return levels.selectExpr(
        f"{month_start('sale_month')} AS month_date",
        "pair_count",
        "100 * exp(level) AS price_index",
    )


def _fit_index_levels(links: pa.Table) -> pa.Table:
    """Solve the normal equations, whose matrix is the Laplacian of the graph of months."""
    earlier, later, pair_counts, log_growth = (
        column.to_numpy() for column in links.columns
    )
    months, month_indices = np.unique(
        np.concatenate([earlier, later]), return_inverse=True
    )
    start, end = np.split(month_indices, 2)
    adjacency = np.zeros((len(months), len(months)), dtype=np.int64)
    adjacency[start, end] = adjacency[end, start] = pair_counts
    rhs = np.bincount(end, log_growth, len(months)) - np.bincount(
        start, log_growth, len(months)
    )

    connected = np.arange(len(months)) == 0
    while (
        reachable := connected | adjacency[connected].any(axis=0)
    ).sum() > connected.sum():
        connected = reachable
    adjacency = adjacency[np.ix_(connected, connected)]
    rhs = rhs[connected]
    degree = adjacency.sum(axis=0)
    levels = np.linalg.solve((np.diag(degree) - adjacency)[1:, 1:], rhs[1:])
    return pa.table(
        {
            "sale_month": months[connected],
            "pair_count": degree,
            "level": np.append(0.0, levels),
        }
    )
