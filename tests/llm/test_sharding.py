"""Test shard table balance, assignment stability and sharded writes."""

from __future__ import annotations

from collections import Counter

import pytest

from eddyline.llm.sharding import ShardTable
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
)
from tests.support import assert_same_rows


def test_slots_are_assigned_in_proportion_to_shard_weights():
    assert set(Counter(ShardTable.fill(64).owners).values()) == {1024, 1025}
    assert Counter(ShardTable.fill({7: 3, 2: 1}, slots=401).owners) == {7: 300, 2: 101}


def test_resharding_moves_few_slots_between_retained_shards():
    original_owners = ShardTable.fill(50).owners
    for changed_shard, new_table in (50, ShardTable.fill(51)), (
        9,
        ShardTable.fill({n: 1 for n in range(50) if n != 9}),
    ):
        unnecessary_moves = sum(
            old != new and changed_shard not in (old, new)
            for old, new in zip(original_owners, new_table.owners)
        )
        assert unnecessary_moves < 0.01 * len(original_owners)


@pytest.mark.parametrize(
    ("shards", "slots"), [(0, 7), (3, 9), (8, 7), ({1: 0}, 7), (2, 2**31 - 1)]
)
def test_rejects_invalid_shard_configuration(shards, slots):
    with pytest.raises(ValueError):
        ShardTable.fill(shards, slots)


def test_writes_each_row_once_to_its_assigned_shard(spark, tmp_path):
    table = ShardTable.fill(4, slots=101)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS * 50, generate_text(0, 100_000)]),
        (1, ""),
        (None, "a"),
        (None, "b"),
    ]
    written_df = table.write(documents(spark, rows), str(tmp_path / "shards"))

    assert_same_rows(written_df.select("doc_id", "text"), rows)
    assignments = written_df.select("doc_id", "slot", "shard").distinct().collect()
    assert len(assignments) == len(dict(rows)) and all(
        table.owners[row.slot] == row.shard for row in assignments
    )
    assert min(Counter(row.shard for row in assignments).values()) > 70
    assert {folder.name for folder in (tmp_path / "shards").glob("shard=*")} == {
        f"shard={n}" for n in range(4)
    }


def test_shard_assignment_avoids_shuffle_and_python_udfs(spark, nothing_broadcast):
    plan = get_physical_plan(
        ShardTable.fill(4, slots=101).place(spark.range(9), key="id")
    )
    assert "BroadcastHashJoin" in plan
    assert not any(
        term in plan for term in ("hashpartitioning", "Python", "Arrow", "ExistingRDD")
    )


def test_handles_empty_input(spark, tmp_path):
    assert (
        ShardTable.fill(2, slots=7)
        .write(documents(spark, []), str(tmp_path / "shards"))
        .collect()
        == []
    )
