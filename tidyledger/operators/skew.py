"""Skew detection for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidyledger.operators.frames import aggregate, comma_join
from tidyledger.operators.sizing import GROUP_ROWS, ConfigurableLimit, is_small
from tidyledger.storage import materialize

# Expected number of sampled rows for a group at the limit. Groups are flagged above half this count,
# so a group at the limit is missed about once in 10^8 times, and a larger group far more rarely.
_SAMPLE_ROWS_AT_LIMIT = 100


def find_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    row_id: Sequence[str] = (),
    limit: ConfigurableLimit = GROUP_ROWS,
    **aggregates: str,
) -> DataFrame | None:
    """Return the keys of the groups near or above `limit`, or None if there are none.

    Group sizes are estimated from a small random sample, as in Spark's range partitioning. Callers
    use the result only to route rows, so sampling never drops rows from their output. The result
    has `keys`, `estimated_rows` and `aggregates` over the sampled rows. Passing `row_id` lets
    the sampling filter be pushed down to the scan, ahead of any expensive expression.
    """
    if is_small(df):
        return None
    max_rows = limit.of(df.sparkSession)
    sample_fraction = min(1.0, _SAMPLE_ROWS_AT_LIMIT / max_rows)
    if row_id:
        sample_df = df.where(
            f"xxhash64({comma_join(row_id)}) / power(2, 64) + 0.5 <= {sample_fraction!r}D"
        )
    else:
        sample_df = df.sample(fraction=sample_fraction, seed=0)
    group_sizes = aggregate(
        sample_df, keys, estimated_rows=f"count(*) / {sample_fraction!r}D", **aggregates
    )
    skewed_groups = materialize(
        group_sizes.where(f"estimated_rows * 2 > {max_rows}"), "crowded-groups"
    )
    return None if skewed_groups.isEmpty() else skewed_groups
