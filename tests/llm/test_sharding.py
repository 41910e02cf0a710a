"""Test that keys are distributed by shard weight and that tree changes move keys only as needed."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from martwright.llm.sharding import (
    Shard,
    assign_shards,
    build_shard_tree,
    shard_for_key,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, index_by_doc_id
from tests.support.plans import physical_plan, find_unscalable_operators
from tests.support.sessions import configured

NUM_KEYS = 100_000


def moves(
    spark, old_tree: list[Shard], new_tree: list[Shard]
) -> dict[tuple[int, int], int]:
    assignments_df = spark.range(NUM_KEYS).select(
        *(shard_for_key(col("id"), tree) for tree in (old_tree, new_tree))
    )
    move_counts_df = (
        assignments_df.toDF("old", "new")
        .filter("old != new")
        .groupBy("old", "new")
        .count()
    )
    return {(old, new): count for old, new, count in move_counts_df.collect()}


def test_distributes_keys_in_proportion_to_shard_weight(spark):
    locations = [
        ("east", "a"),
        ("east", "a"),
        ("east", "b"),
        ("west", "a"),
        ("north", "a"),
    ]
    tree = [Shard(*location, 10 + i, 4 - i) for i, location in enumerate(locations)]
    counts = dict(
        spark.range(NUM_KEYS).groupBy(shard_for_key(col("id"), tree)).count().collect()
    )
    assert counts == pytest.approx(
        {10: 40_000, 11: 30_000, 12: 20_000, 13: 10_000}, rel=0.03
    )


def test_adding_shard_in_new_region_moves_keys_only_to_that_shard(spark):
    move_counts = moves(spark, build_shard_tree(16), build_shard_tree(17))
    assert move_counts.keys() == {(old, 16) for old in range(16)}
    assert sum(move_counts.values()) == pytest.approx(NUM_KEYS / 17, rel=0.05)


def test_keys_move_only_to_subtrees_that_gained_weight(spark):
    tree = build_shard_tree(24)
    move_counts = moves(spark, tree, [replace(tree[0], weight=3), *tree[1:]])
    assert move_counts
    for old, new in move_counts:
        if old // 8 != new // 8:
            assert new // 8 == 0
        elif old // 4 != new // 4:
            assert new // 4 == 0
        else:
            assert new == 0


def test_assignment_is_independent_of_shard_order(spark):
    assert moves(spark, build_shard_tree(11), build_shard_tree(11)[::-1]) == {}


@pytest.mark.usefixtures("without_broadcast")
def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "'same' AS text")
    tree = build_shard_tree(3)
    assignments_df = assign_shards(docs, tree)
    rows = index_by_doc_id(assignments_df)
    shard_sizes = Counter(row.shard for row in rows.values())
    expected = {
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    }
    assert {(row.shard, row.slot) for row in rows.values()} == expected
    assert find_unscalable_operators(
        assignments_df
    ) == [] and "Python" not in physical_plan(assignments_df)
    with configured(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert index_by_doc_id(assign_shards(docs.repartition(5), tree)) == rows


def test_output_is_partitioned_by_shard(spark, tmp_path):
    assignments_df = assign_shards(spark.range(200).toDF("doc_id"), build_shard_tree(2))
    write_shards(assignments_df, str(tmp_path / "shards"))
    shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    assert index_by_doc_id(shard_df) == index_by_doc_id(
        assignments_df.filter("shard = 1").drop("shard")
    )


def test_handles_edge_case_and_empty_tables(odd_docs, no_docs):
    assignments = index_by_doc_id(assign_shards(odd_docs, build_shard_tree(16)))
    assert {
        doc_id: row.row.text or "" for doc_id, row in assignments.items()
    } == EDGE_CASE_TEXTS
    assert assign_shards(no_docs, build_shard_tree(16)).collect() == []


@pytest.mark.parametrize(
    "tree", [[], [Shard("a", "a", 0)] * 2, [Shard("a", "a", 0, -1)]]
)
def test_rejects_invalid_shard_trees(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(col("id"), tree)
