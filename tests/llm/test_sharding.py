"""Tests for the shard lookup table and shard assignment."""

from collections import Counter

import pytest

from tests.llm.corpora import (
    make_documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, read_rows, collect_rows
from tidyledger.llm.queries import NUM_SHARDS, shard_placement
from tidyledger.llm.sharding import ShardTable


def test_slot_allocation_follows_weights_and_ignores_shard_order():
    slot_counts = Counter(ShardTable.build(range(100)).owners).values()
    assert len(slot_counts) == 100 and max(slot_counts) - min(slot_counts) == 1
    assert ShardTable.build([3, 1, 2], 101) == ShardTable.build([1, 2, 3, 3], 101)
    assert Counter(ShardTable.build({0: 1, 1: 3}, 401).owners) == {0: 101, 1: 300}


def test_removing_shard_reassigns_few_other_slots():
    before = ShardTable.build(range(100))
    after = ShardTable.build(set(range(100)) - {17})
    assert sum(
        old != new and old != 17 for old, new in zip(before.owners, after.owners)
    ) < 0.01 * len(before.owners)


@pytest.mark.parametrize(
    "shards, slots", [([], 7), ([0], 9), (range(8), 7), ({0: 0}, 7), ([0], 2**31 - 1)]
)
def test_build_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        ShardTable.build(shards, slots)


def test_edge_case_rows_are_assigned_without_shuffle_and_round_trip(spark, tmp_path):
    null_id_rows = [{"doc_id": None, "text": str(n % 100)} for n in range(200)]
    docs = with_conflicting_columns(
        make_documents(spark, None, "", "w " * 500_000, *null_id_rows), "slot", "shard"
    )
    shard_table = ShardTable.build(range(4), 401)
    assigned_rows = collect_rows(shard_table.place(docs))
    assert len(assigned_rows) == 203 and preserves_conflicting_columns(assigned_rows)
    assert all(row["shard"] == shard_table.owners[row["slot"]] for row in assigned_rows)
    assert len({(row["text"], row["slot"]) for row in assigned_rows}) == 103
    assert min(Counter(row["shard"] for row in assigned_rows).values()) > 25
    assert "hashpartitioning" not in get_executed_plan(shard_table.place(docs))
    assert_same_rows(shard_table.write(docs, f"{tmp_path}/shards"), assigned_rows)
    assert (
        collect_rows(shard_table.write(make_documents(spark), f"{tmp_path}/none")) == []
    )


def test_adding_shard_moves_proportional_share_of_rows(spark):
    assigned_df = ShardTable.build(range(9)).place(
        make_documents(spark, *["text"] * 2000)
    )
    moves = collect_rows(ShardTable.build(range(10)).moves(assigned_df))
    assert 150 < len(moves) < 260 and sum(
        row["shard"] == 9 for row in moves
    ) > 0.9 * len(moves)
    assert all(row["old_shard"] != row["shard"] for row in moves)


def test_query_assigns_every_document_to_expected_shard(spark, corpus_dir):
    result = collect_rows(shard_placement(spark, corpus_dir))
    owners = ShardTable.build(range(NUM_SHARDS)).owners
    docs = read_rows(corpus_dir, "documents")
    assert sorted(row["doc_id"] for row in result) == sorted(
        doc["doc_id"] for doc in docs
    )
    assert all(row["shard"] == owners[row["slot"]] for row in result)
