"""Near-duplicate detection using HyperMinHash, with candidates verified on full shingle sets.

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no further work.
2. Assign nodes whose sketches match on a band to the same LSH bucket.
3. Compare each node with the pivot (smallest node) of each of its buckets. This connects even a very
   large group of near-duplicates in linear time.
4. In buckets that still contain several components, compare nodes across components in bounded-size tiles.

Every pair that shares a bucket is therefore either compared or transitively connected, with no cap on
bucket size. Pairs are only generated within a task, which emits no more edges than it has nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode
from xxhash import xxh3_128_digest

from tidyledger.llm.batches import map_rows
from tidyledger.llm.hyperminhash import (
    NUM_BUCKETS,
    band_keys,
    estimate_similarity,
    shingle_set,
    build_sketch,
)
from tidyledger.llm.tables import (
    KEY_TYPE,
    select_by_key,
    row_key,
    stored,
    materialize_with_cleanup,
    task_count,
)
from tidyledger.operators.components import connected_components
from tidyledger.operators.frames import aggregate, with_columns
from tidyledger.operators.lookup import salted_join

_KEY = row_key("doc_id", "text")
_TILE_KEYS = ("bucket", "held_block", "probing_block")
_TILE_SCHEMA = "bucket bigint, held_block bigint, probing_block bigint, probes boolean, node bigint, component bigint"
# Fixed task overhead per node, measured in shingles.
_LOAD_PER_NODE = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their `shingle_words`-word shingle sets have a Jaccard similarity of at least `percent`.

    A pair at exactly 75% shares none of the 32 four-register bands about 5 times in a million, and
    is underestimated by `deviations` standard deviations about as rarely. The false negative rate is
    far lower for more similar pairs. `block_shingles` bounds task memory and does not affect results.
    """

    shingle_words: int = 5
    percent: int = 75
    band_width: int = 4
    deviations: float = 4.75
    block_shingles: int = 1_000_000


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row of `docs`; other columns are ignored.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if it equals
    `doc_id`. Null texts and texts without words match nothing. Every row is a document: duplicate rows
    get the same result, and rows with the same id but different texts are evaluated separately.
    `component_id` is null only if all ids in the group are null. Empty input produces empty output.
    """
    groups = materialize_with_cleanup(
        docs.sparkSession, "near-duplicates", lambda: _assign_groups(docs, similarity)
    )
    return groups.selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` group, choosing the smallest id and preserving all columns."""

    def get_representative_keys() -> DataFrame:
        return (
            _assign_groups(docs, similarity)
            .where("key = first.key")
            .select("key")
            .distinct()
        )

    return select_by_key(
        docs,
        _KEY,
        materialize_with_cleanup(docs.sparkSession, "keepers", get_representative_keys),
    )


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `key`, `doc_id` and `n_shingles`, with its group's representative in `first`."""
    texts = docs.selectExpr(
        f"{_KEY} AS key", "bigint(doc_id) AS doc_id", "binary(text) AS text"
    )
    schema = f"key {KEY_TYPE}, doc_id bigint, n_shingles bigint, set_id binary, sketch binary"
    sketches = stored(
        map_rows(texts, partial(_sketch_texts, similarity), schema), "sketches"
    )
    sketches = with_columns(
        sketches, own="struct(doc_id IS NULL AS nameless, doc_id, key)"
    )
    non_empty = sketches.where("n_shingles > 0")
    nodes = aggregate(
        non_empty, ["set_id", "n_shingles"], first="min(own)", sketch="min(sketch)"
    )
    nodes = stored(
        with_columns(nodes, node="monotonically_increasing_id()"), "shingle-sets"
    )

    components = _find_components(docs, nodes, similarity)
    representatives = stored(
        aggregate(
            nodes.join(components, "node"), ["component"], first_linked="min(first)"
        ),
        "firsts",
    )
    set_representatives = nodes.join(
        _salted_inner_join(components, representatives, "component"), "node", "left"
    )
    set_representatives = set_representatives.selectExpr(
        "set_id", "coalesce(first_linked, first) AS first"
    )
    rows = salted_join(
        sketches.drop("sketch"), set_representatives, ["set_id"], never_null=["set_id"]
    )
    return rows.selectExpr(
        "key", "doc_id", "n_shingles", "coalesce(first, own) AS first"
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `node` and `component` for nodes with at least one edge."""
    members = _bucket_members(nodes, similarity)
    candidate_nodes = nodes.select("first.key", "node", "n_shingles", "sketch").join(
        members.select("node").distinct(), "node"
    )
    candidates = select_by_key(docs.select("doc_id", "text"), _KEY, candidate_nodes)
    candidates = stored(
        candidates.selectExpr("node", "n_shingles", "sketch", "binary(text) AS text"),
        "candidates",
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        # A node has one row per tile rather than per pair, which avoids skewed join keys.
        with_sketches = _partition_by_tile(tiles.join(candidates.drop("text"), "node"))
        filtered_tiles = map_rows(
            with_sketches, partial(_filter_candidates, similarity), _TILE_SCHEMA
        )
        with_texts = _partition_by_tile(filtered_tiles.join(candidates, "node"))
        return map_rows(
            with_texts,
            partial(_verify_candidates, similarity),
            "left bigint, right bigint",
        )

    pivot_components = connected_components(
        find_edges(_build_pivot_tiles(members, similarity))
    )
    non_pivots = members.where("node <> pivot").join(pivot_components, "node", "left")
    non_pivots = stored(
        non_pivots.selectExpr(
            "bucket", "node", "load", "coalesce(component, node) AS component"
        ),
        "others",
    )
    return connected_components(
        find_edges(_build_cross_component_tiles(non_pivots, similarity)).union(
            pivot_components
        )
    )


def _bucket_members(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `bucket`, `node`, `load`, `pivot` and `bucket_load` for each member of a bucket with multiple nodes."""

    def compute_bucket_keys(sketches: pa.Array) -> pa.Array:
        keys = band_keys(_decode_registers(sketches.to_pylist()), similarity.band_width)
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    bands = nodes.select(
        explode(arrow_udf(compute_bucket_keys, "array<bigint>")("sketch")).alias(
            "bucket"
        ),
        "node",
        (col("n_shingles") + _LOAD_PER_NODE).alias("load"),
    )
    buckets = aggregate(
        bands, ["bucket"], pivot="min(node)", bucket_load="sum(load)", nodes="count(*)"
    )
    return stored(
        _salted_inner_join(
            bands, stored(buckets.where("nodes > 1").drop("nodes"), "buckets"), "bucket"
        ),
        "members",
    )


def _build_pivot_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return tiles with one pivot on the build side, probed by a block of the nodes that share a bucket with it."""
    pivot_pairs = aggregate(
        members.where("node <> pivot"), ["pivot", "node"], load="max(bucket_load)"
    )
    return pivot_pairs.selectExpr(
        "pivot AS bucket",
        "-1L AS held_block",
        f"pmod(xxhash64(node), ceil(load / {similarity.block_shingles})) AS probing_block",
        "stack(2, false, pivot, pivot, true, node, node) AS (probes, node, component)",
    ).distinct()


def _build_cross_component_tiles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return tiles covering all pairs in a bucket except those within its largest component, whose blocks come last."""
    component_loads = aggregate(members, ["bucket", "component"], load="sum(load)")
    block_counts = aggregate(
        component_loads,
        ["bucket"],
        largest="max(struct(load, component)).component",
        held_blocks=f"ceil((sum(load) - max(load)) / {similarity.block_shingles})",
        last_blocks=f"ceil(max(load) / {similarity.block_shingles})",
    )
    with_blocks = with_columns(
        _salted_inner_join(
            members,
            stored(block_counts.where("held_blocks > 0"), "unsettled"),
            "bucket",
        ),
        block="if(component = largest, held_blocks + pmod(hash(node), last_blocks), pmod(hash(node), held_blocks))",
    )
    build_side_expr = "transform(sequence(block, held_blocks + last_blocks - 1), other -> array(block, other, 0))"
    probe_side_expr = "transform(sequence(0L, least(block, held_blocks - 1)), other -> array(other, block, 1))"
    tile_assignments = with_blocks.selectExpr(
        "*",
        f"explode(concat(if(block < held_blocks, {build_side_expr}, array()), {probe_side_expr})) AS role",
    )
    return tile_assignments.selectExpr(
        "bucket",
        "role[0] AS held_block",
        "role[1] AS probing_block",
        "role[2] = 1 AS probes",
        "node",
        "component",
    )


def _salted_inner_join(
    rows: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    return salted_join(rows, lookup_df, [join_key], "inner", never_null=[join_key])


def _partition_by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition(
        task_count(rows.sparkSession), *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS, "probes")


def _decode_registers(sketches: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(sketches), np.uint16).reshape(-1, NUM_BUCKETS)


def _sketch_texts(similarity: SimilarityConfig, rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        shingles = shingle_set(row.pop("text"), similarity.shingle_words)
        registers = build_sketch(shingles).tobytes()
        yield row | {
            "n_shingles": len(shingles),
            "set_id": xxh3_128_digest(shingles),
            "sketch": registers,
        }


class _BuildSideBlock:
    """The build side of a tile, kept in memory while the probe side is streamed."""

    def __init__(self, rows: list[dict], similarity: SimilarityConfig) -> None:
        self.rows, self._similarity = rows, similarity
        self._sketches = _decode_registers([row["sketch"] for row in rows])
        self._sizes = np.array([row["n_shingles"] for row in rows])
        self.components = np.array([row["component"] for row in rows])

    def candidates(self, probe: dict) -> np.ndarray:
        """Return the indices of rows in other components that pass the size and estimated similarity filters."""
        size = probe["n_shingles"]
        threshold = self._similarity.percent
        size_mask = (100 * self._sizes >= threshold * size) & (
            100 * size >= threshold * self._sizes
        )
        indices = np.flatnonzero(size_mask & (self.components != probe["component"]))
        if not len(indices):
            return indices
        estimates, bucket_counts = estimate_similarity(
            np.frombuffer(probe["sketch"], np.uint16), self._sketches[indices]
        )
        margin = self._similarity.deviations * np.sqrt(
            threshold * (100 - threshold) / bucket_counts
        )
        return indices[100 * estimates >= threshold - margin]

    def confirmed(self, probe: dict) -> np.ndarray:
        """Return the indices of `candidates` whose exact Jaccard similarity meets the threshold."""
        indices = self.candidates(probe)
        if not len(indices):
            return indices
        vocabulary, encoded_sets = self._numbered_sets
        probe_shingles = shingle_set(probe["text"], self._similarity.shingle_words)
        vocab_indices = np.searchsorted(vocabulary, probe_shingles)
        in_probe = np.zeros(len(vocabulary), bool)
        in_probe[
            vocab_indices[vocabulary.take(vocab_indices, mode="clip") == probe_shingles]
        ] = True
        sizes = self._sizes[indices]
        candidate_shingle_ids = np.concatenate(
            [encoded_sets[index] for index in indices.tolist()]
        )
        intersection_sizes = np.add.reduceat(
            in_probe.take(candidate_shingle_ids),
            np.cumsum(sizes) - sizes,
            dtype=np.int64,
        )
        return indices[
            100 * intersection_sizes
            >= self._similarity.percent
            * (sizes + len(probe_shingles) - intersection_sizes)
        ]

    @cached_property
    def _numbered_sets(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """The block's sorted shingle vocabulary, and each row's set encoded as indices into it."""
        shingle_sets = [
            shingle_set(row.pop("text"), self._similarity.shingle_words)
            for row in self.rows
        ]
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        return vocabulary, np.split(shingle_ids, np.cumsum(self._sizes)[:-1])


def _iter_tiles(
    similarity: SimilarityConfig, rows: Iterator[dict]
) -> Iterator[tuple[_BuildSideBlock, Iterator[dict]]]:
    for _, tile in groupby(rows, itemgetter(*_TILE_KEYS)):
        build_rows = []
        for is_probe, side_rows in groupby(tile, itemgetter("probes")):
            if not is_probe:
                build_rows = list(side_rows)
            elif build_rows:
                yield _BuildSideBlock(build_rows, similarity), side_rows


def _filter_candidates(
    similarity: SimilarityConfig, rows: Iterator[dict]
) -> Iterator[dict]:
    """Yield the rows that have a candidate match in their tile. Only these rows need their text joined in."""
    for build_side, probe_rows in _iter_tiles(similarity, rows):
        has_candidate = np.zeros(len(build_side.rows), bool)
        for probe in probe_rows:
            indices = build_side.candidates(probe)
            if len(indices):
                has_candidate[indices] = True
                yield probe
        yield from (build_side.rows[index] for index in np.flatnonzero(has_candidate))


def _verify_candidates(
    similarity: SimilarityConfig, rows: Iterator[dict]
) -> Iterator[dict]:
    """Yield each tile's verified edges, using union-find to skip pairs that are already connected."""
    for build_side, probe_rows in _iter_tiles(similarity, rows):
        parents: dict[int, int] = {}
        for probe in probe_rows:
            while probe["component"] in parents:
                probe["component"] = parents[probe["component"]]
            for index in build_side.confirmed(probe).tolist():
                root, child = sorted(
                    (probe["component"], int(build_side.components[index]))
                )
                if root != child:
                    yield {
                        "left": build_side.rows[index]["node"],
                        "right": probe["node"],
                    }
                    probe["component"] = parents[child] = build_side.components[
                        build_side.components == child
                    ] = root
