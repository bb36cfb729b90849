"""Connected components of a graph given as an edge table."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidyledger.operators.frames import aggregate
from tidyledger.operators.lookup import Lookup, lookup
from tidyledger.operators.sizing import GROUP_VALUES
from tidyledger.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for each endpoint in `edges` (`left`, `right`).

    A component is identified by one of its nodes. Each task contracts its local components to
    their node with the lowest random priority. The remaining links between local components form
    a smaller graph, which is solved recursively. Edges are partitioned by node, so each node is
    co-located with its neighbours and even a single long chain shrinks by a constant factor per
    level, as in randomised contraction (Boegeholz, Brand and Todor, 2020).
    """
    return _contract_graph(
        edges.selectExpr("bigint(left) AS left", "bigint(right) AS right"), level=0
    )


def _contract_graph(edges: DataFrame, level: int) -> DataFrame:
    edges = materialize(edges.where("left <> right").distinct(), "edges")
    capacity = GROUP_VALUES.of(edges.sparkSession)
    num_partitions = max(1, math.ceil(2 * edges.count() / capacity))
    adjacency = edges.selectExpr(
        "stack(2, left, right, right, left) AS (node, neighbour)"
    )
    adjacency = (
        adjacency.coalesce(1)
        if num_partitions == 1
        else adjacency.repartition(num_partitions, "node").sortWithinPartitions("node")
    )
    label_partition = partial(_label_local_components, capacity=capacity, level=level)
    local_components = materialize(
        adjacency.mapInArrow(label_partition, "node bigint, component bigint"), "pieces"
    )
    if num_partitions == 1:
        return local_components

    min_labels = Lookup(
        aggregate(local_components, ["node"], piece="min(component)"),
        ["node"],
        store=True,
    )
    merged = _contract_graph(
        min_labels.join(local_components).selectExpr(
            "piece AS left", "component AS right"
        ),
        level + 1,
    )
    labels = lookup(min_labels.table, merged.toDF("piece", "component"), ["piece"])
    return materialize(
        labels.selectExpr("node", "coalesce(component, piece) AS component"),
        "components",
    )


def _label_local_components(
    batches: Iterator[pa.RecordBatch], capacity: int, level: int
) -> Iterator[pa.RecordBatch]:
    """Label the local components of a partition, buffering roughly `capacity` edges at a time."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > capacity:
            yield _union_find(pa.Table.from_batches(buffer), level)
            buffer = []
    if buffer:
        yield _union_find(pa.Table.from_batches(buffer), level)


def _compute_node_priorities(nodes: np.ndarray, level: int) -> np.ndarray:
    """Hash nodes to pseudorandom priorities, seeded by `level` so they are consistent across tasks."""
    hashes = nodes.astype(np.uint64)
    for multiplier in np.random.default_rng(level).integers(
        2**63, size=2, dtype=np.uint64
    ):
        hashes = hashes * (multiplier | np.uint64(1))
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _union_find(edges: pa.Table, level: int) -> pa.RecordBatch:
    """Run vectorized union-find: link each root to its lowest adjacent root, then apply path compression."""
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    _, first_indices, endpoint_ranks = np.unique(
        _compute_node_priorities(endpoints, level),
        return_index=True,
        return_inverse=True,
    )
    nodes = endpoints[first_indices]
    left, right = np.split(endpoint_ranks, 2)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "component": nodes[root]})
