"""Tests that the lookup table is balanced and stable, and sharding uses no shuffle or Python UDFs."""

from collections import Counter

import pytest

from tests.llm.support import create_df
from tests.support import rows_of
from trendlens.llm.sharding import (
    assign_shards,
    build_lookup_table,
    run_document_shards,
    write_shards,
)

SHARDS = [f"node-{letter}" for letter in "abcdefghij"]


def test_shard_slot_counts_differ_by_at_most_one():
    counts = Counter(build_lookup_table(SHARDS, 1009))
    assert sorted(counts.values()) == [100] + [101] * 9


def test_removing_shard_reassigns_few_slots_of_remaining_shards():
    before = build_lookup_table(SHARDS, 65_537)
    after = build_lookup_table(SHARDS[:-1], 65_537)
    reassigned_count = sum(old != new for old, new in zip(before, after) if old != 9)
    assert reassigned_count < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, size",
    [
        ([], 7),
        (["a", "a"], 7),
        (["a"], 9),
        (["a"], 1),
        (SHARDS, 7),
        (["a"], 2_147_483_647),
    ],
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_assigns_shards_by_slot_regardless_of_shard_order(spark):
    rows = [(doc_id, "text") for doc_id in range(-50, 200)]
    rows += [(None, None), (None, ""), (7, "text"), (7, "long " * 100_000)]
    documents_df = create_df(spark, rows)
    sharded_df = assign_shards(documents_df, SHARDS[::-1], table_size=101)
    lookup_table = build_lookup_table(SHARDS, 101)
    assignments = rows_of(sharded_df, "doc_id", "slot", "shard")
    assert sorted(sharded_df.columns) == sorted(documents_df.columns)
    assert len(assignments) == len(rows) and len(set(assignments)) == 251
    assert all(shard == SHARDS[lookup_table[slot]] for _, slot, shard in assignments)


def test_assign_shards_handles_empty_input(spark):
    assert assign_shards(create_df(spark, []), SHARDS).collect() == []


def test_write_shards_preserves_all_rows(spark, tmp_path):
    sharded_df = assign_shards(
        create_df(spark, [(doc_id, "x") for doc_id in range(300)]), SHARDS
    )
    write_shards(sharded_df, str(tmp_path / "out"))
    stored_df = spark.read.parquet(str(tmp_path / "out"))
    assert len(list(tmp_path.glob("out/shard=*"))) == len(SHARDS)
    assert rows_of(stored_df, "doc_id", "shard") == rows_of(
        sharded_df, "doc_id", "shard"
    )


def test_plan_uses_broadcast_join_without_shuffle_or_python(spark, sample_dir):
    plan = (
        run_document_shards(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BroadcastHashJoin" in plan
    assert not any(
        keyword in plan
        for keyword in ("hashpartitioning", "Python", "Arrow", "ExistingRDD")
    )
