"""Exact top-k inner product search over integer vectors, based on LEMP and FEXIPRO (Li et al., 2017).

Items are scanned in descending norm order, so a query terminates early once the product of the norms
falls below its k-th best score. Until then, each pair first gets a partial inner product over the items'
top singular vectors. The Cauchy-Schwarz inequality bounds the residual, and only pairs that can still
enter the top k are scored exactly.

The block with the largest norms sets each query's score threshold (the `floor` column). Only the remaining
blocks whose norms are large enough to meet that threshold are then searched, in parallel. Neither side is
broadcast or loaded in full by a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidyledger.llm.tables import (
    stored,
    materialize_with_cleanup,
    task_count,
    with_position,
)
from tidyledger.operators.frames import aggregate, comma_join, with_columns

_HITS_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score bigint"
_NO_THRESHOLD = -(2**63)
_MAX_VECTOR_NORM = 2**31
# Bounds are widened by this fraction of the product of the norms, well above double-precision rounding error.
_BOUND_TOLERANCE = 1e-9
# Caps the size of the SVD input. Further dimensions are not rotated and count towards the residual.
_MAX_ROTATED_DIMENSIONS = 1024
_NORM_BUCKETS = 256
_ITEMS_PER_BATCH = 1024
_CELLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SearchConfig:
    """Block sizes and the fraction of item `energy` covered by partial inner products. Affects performance only."""

    item_block: int = 16_384
    query_block: int = 1024
    energy: float = 0.9


def quantize(vector: str, scale: int) -> str:
    """Return SQL for floor(`scale` * x) per component. Null, non-finite and out-of-range components become null."""
    scaled = f"double(x) * {scale}"
    return f"transform({vector}, x -> if(abs({scaled}) < {_MAX_VECTOR_NORM}, floor({scaled}), NULL))"


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    *,
    skip_own_id: bool = False,
    tuning: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return up to `k` top-scoring items per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and an integer array `vector`; other columns are ignored. Ties go to the
    smaller id. Rows are dropped if the id, the vector or any component is null, or if the norm is
    2^31 or more, where scores could overflow. Shorter vectors are zero-padded. Duplicate items are all
    candidates, while query rows are deduplicated. With `skip_own_id`, items that share the query's id
    are excluded. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    search = partial(
        _search,
        _filter_valid_vectors(queries).distinct(),
        _filter_valid_vectors(items),
        k,
        skip_own_id,
        tuning,
    )
    return materialize_with_cleanup(items.sparkSession, "neighbours", search)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    norm_expr = (
        "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)) AS norm"
    )
    with_norm_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector", norm_expr
    )
    return with_norm_df.where(f"vec_id IS NOT NULL AND norm < {_MAX_VECTOR_NORM}")


def _search(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    skip_own_id: bool,
    tuning: SearchConfig,
) -> DataFrame:
    items = with_position(
        with_columns(items, shortness="-norm"), ["shortness", "vec_id"]
    )
    items = items.selectExpr(
        "vec_id", "vector", "norm", f"position div {tuning.item_block} AS block"
    )
    queries = stored(
        with_columns(queries, query="monotonically_increasing_id()"), "queries"
    )
    num_groups = max(1, math.ceil(queries.count() / tuning.query_block))
    queries = with_columns(queries, query_group=f"pmod(xxhash64(query), {num_groups})")
    basis = items.sparkSession.sparkContext.broadcast(
        _top_singular_vectors(items, tuning.energy)
    )

    def search_tile(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, item_table, basis.value, k, skip_own_id)

    def search_blocks(query_df: DataFrame, item_df: DataFrame) -> DataFrame:
        item_df = with_columns(
            item_df, query_group=f"explode(sequence(0L, {num_groups - 1}L))"
        )
        tile_keys = ("query_group", "block")
        num_tasks = task_count(items.sparkSession)
        query_df, item_df = (
            df.repartition(num_tasks, *tile_keys).groupBy(*tile_keys)
            for df in (query_df, item_df)
        )
        return query_df.cogroup(item_df).applyInArrow(search_tile, _HITS_SCHEMA)

    seed_hits = search_blocks(
        with_columns(queries, block="0L", floor="bigint(NULL)"),
        items.where("block = 0"),
    )
    seed_hits = stored(seed_hits, "first-hits")
    thresholds = aggregate(
        seed_hits, ["query"], floor=f"if(count(*) = {k}, min(score), NULL)"
    )
    queries = with_columns(
        queries.join(thresholds, "query", "left"), reach=_candidate_block_count(items)
    )
    queries = stored(queries.where("reach > 1"), "open-queries")
    max_blocks = aggregate(queries, [], reach="coalesce(max(reach), 0)").first().reach
    query_block_pairs = with_columns(queries, block="explode(sequence(1L, reach - 1))")
    other_hits = search_blocks(
        query_block_pairs, items.where(f"block > 0 AND block < {max_blocks}")
    )
    ranked_df = with_columns(
        seed_hits.union(other_hits),
        rank="row_number() OVER (PARTITION BY query ORDER BY score DESC, vec_id)",
    )
    return ranked_df.where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")


def _candidate_block_count(items: DataFrame) -> str:
    """Return SQL for the number of leading blocks that can meet a query's threshold, using per-bucket maximum norms."""
    num_blocks = (
        aggregate(items, [], blocks="coalesce(max(block), 0) + 1").first().blocks
    )
    bucket_size = math.ceil(num_blocks / _NORM_BUCKETS)
    max_norms = [
        row.norm
        for row in aggregate(
            items, [f"block div {bucket_size}"], norm="max(norm)"
        ).collect()
    ] or [0.0]
    norms_sql = comma_join(f"{norm * (1 + _BOUND_TOLERANCE)!r}D" for norm in max_norms)
    return f"least({num_blocks}L, {bucket_size}L * size(filter(array({norms_sql}), top -> floor IS NULL OR top * norm >= floor)))"


def _top_singular_vectors(items: DataFrame, energy: float) -> np.ndarray:
    """Return the right singular vectors (as columns) that capture the given `energy` fraction, via the Gram matrix."""
    dim = min(
        aggregate(items, [], width="greatest(max(size(vector)), 1)").first().width,
        _MAX_ROTATED_DIMENSIONS,
    )

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((dim, dim))
        for batch in batches:
            vectors = _to_matrix(batch["vector"], dim).astype(np.float64)
            partial_gram += vectors.T @ vectors
        yield pa.record_batch(
            {"cell": np.arange(partial_gram.size), "value": partial_gram.ravel()}
        )

    cells = items.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    cells = aggregate(cells, ["cell"], value="sum(value)").toArrow()
    gram = np.zeros(dim * dim)
    gram[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    basis, eigenvalues, _ = np.linalg.svd(gram.reshape(dim, dim), hermitian=True)
    return basis[
        :, : np.searchsorted(np.cumsum(eigenvalues), energy * eigenvalues.sum()) + 1
    ]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to `dim` columns."""
    if (pc.max(pc.list_value_length(vectors)).as_py() or 0) > dim:
        vectors = pc.list_slice(vectors, 0, dim)
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def bounding_vectors(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Reduce vectors to (projection, residual norm, tolerance), whose inner products upper-bound the exact scores."""
    vectors = vectors.astype(np.float64)
    projection = vectors[:, : len(basis)] @ basis
    squared_norms = np.square(vectors).sum(axis=1)
    squared_residuals = np.maximum(
        squared_norms * (1 + _BOUND_TOLERANCE) - np.square(projection).sum(axis=1), 0
    )
    return np.column_stack(
        [
            projection,
            np.sqrt(squared_residuals),
            np.sqrt(squared_norms * _BOUND_TOLERANCE),
        ]
    )


def _search_tile(
    query_table: pa.Table,
    item_table: pa.Table,
    basis: np.ndarray,
    k: int,
    skip_own_id: bool,
) -> pa.Table:
    """Return each query's top `k` items in the block that meet its score threshold."""
    item_table = item_table.sort_by([("norm", "descending")])
    max_dims = (
        pc.max(pc.list_value_length(table["vector"])).as_py() or 0
        for table in (query_table, item_table)
    )
    dim = max(min(max_dims), len(basis))
    queries = _to_matrix(query_table["vector"], dim)
    items = _to_matrix(item_table["vector"], dim)
    query_bounds = bounding_vectors(queries, basis)
    item_bounds = bounding_vectors(items, basis)
    query_ids = query_table["vec_id"].to_numpy()
    item_ids = item_table["vec_id"].to_numpy()
    query_norms = query_table["norm"].to_numpy() * (1 + _BOUND_TOLERANCE)
    item_norms = item_table["norm"].to_numpy()
    thresholds = query_table["floor"].fill_null(_NO_THRESHOLD).to_numpy().copy()

    top_hits, start = np.empty((3, 0), np.int64), 0
    while start < len(items) and len(
        active := np.flatnonzero(query_norms * item_norms[start] >= thresholds)
    ):
        # Thresholds rise fastest early on, so the batch size starts small and doubles.
        stop = start + min(max(start, k + 1), _ITEMS_PER_BATCH)
        rows, columns = np.nonzero(
            query_bounds[active] @ item_bounds[start:stop].T >= thresholds[active, None]
        )
        rows, columns = active[rows], start + columns
        scores = _exact_scores(queries, rows, items, columns)
        is_hit = scores >= thresholds[rows]
        if skip_own_id:
            is_hit &= query_ids[rows] != item_ids[columns]
        top_hits = _keep_top_k(
            np.hstack(
                [top_hits, np.stack([rows, item_ids[columns], scores])[:, is_hit]]
            ),
            k,
            thresholds,
        )
        start = stop
    rows, ids, scores = top_hits
    return pa.table(
        {
            "query": query_table["query"].take(rows),
            "query_id": query_ids[rows],
            "vec_id": ids,
            "score": scores,
        }
    )


def _exact_scores(
    queries: np.ndarray, rows: np.ndarray, items: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    batch_size = _CELLS_PER_BATCH // queries.shape[1] + 1
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.einsum(
            "ij,ij->i", queries[rows[batch]], items[columns[batch]]
        )
    return scores


def _keep_top_k(hits: np.ndarray, k: int, thresholds: np.ndarray) -> np.ndarray:
    """Keep the top `k` hits per query, and raise `thresholds` in place for queries that have `k` hits.

    Each column of `hits` is (query row, item id, score).
    """
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    ranks = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) + 1
    thresholds[hits[0, ranks == k]] = hits[2, ranks == k]
    return hits[:, ranks <= k]
