"""Skew-aware joins match plain joins and distribute hot keys across tasks."""

import pytest

from martwright import sizes
from martwright.operators.joins import (
    SALT_COLUMN,
    HotKeys,
    skew_aware_join,
    join_optional_children,
    prefilter_lookup,
)
from martwright.sizes import is_small
from martwright.sources.storage import materialize, measured
from tests.support.compare import assert_rows
from tests.support.plans import largest_task_share, physical_plan
from tests.support.sessions import NO_COALESCING, broadcast_threshold_conf, configured


def skewed(spark, hot_key: str):
    """Return 3,000 rows, half of which are exact duplicates with the hot key."""
    key_expr = f"CASE WHEN id % 2 = 0 THEN {hot_key} ELSE id % 400 END AS key"
    return spark.range(3000, numPartitions=30).selectExpr(
        "id % 2 * id AS value", key_expr
    )


@pytest.fixture
def lookup(spark):
    return spark.range(300).selectExpr("int(id) AS key", "id * 2 AS doubled")


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "hot_key", ["7", "999", "NULL"], ids=["known", "dangling", "null"]
)
def test_salted_join_matches_plain_join(spark, lookup, hot_key, how):
    skewed_df = skewed(spark, hot_key)
    duplicated_lookup_df = lookup.union(lookup.filter("key < 10"))
    joined_df = skew_aware_join(skewed_df, duplicated_lookup_df, "key", how)
    assert SALT_COLUMN in physical_plan(joined_df)
    assert joined_df.columns[:2] == skewed_df.columns
    assert_rows(
        joined_df,
        skewed_df.join(duplicated_lookup_df, "key", how)
        .select(joined_df.columns)
        .collect(),
    )


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_is_distributed_across_tasks(spark, lookup, hot_key):
    skewed_df = skewed(spark, hot_key)
    with configured(spark, NO_COALESCING):
        assert largest_task_share(skewed_df.join(lookup, "key", "left")) > 0.5
        assert (
            largest_task_share(skew_aware_join(skewed_df, lookup, "key", "left")) < 0.25
        )
        assert (
            largest_task_share(join_optional_children(lookup, skewed_df, "key", True))
            < 0.25
        )


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("how", ["left", "full"])
def test_outer_join_keeps_each_unmatched_parent_once(spark, lookup, how):
    children_df = skewed(spark, "7")
    joined_df = join_optional_children(
        lookup, children_df, "key", keep_orphans=how == "full"
    )
    assert_rows(joined_df, lookup.join(children_df, "key", how).collect())


@pytest.mark.usefixtures("without_broadcast")
def test_uniform_and_empty_tables_have_no_hot_keys(spark):
    assert not HotKeys.find(spark.range(1000), ["id"])
    assert not HotKeys.find(spark.range(0), ["id"])
    hashes_by_shards = HotKeys.find(skewed(spark, "7"), ["key"]).hashes_by_shards
    assert list(map(len, hashes_by_shards.values())) == [1]


@pytest.mark.usefixtures("without_broadcast")
def test_key_replication_scales_with_row_count(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 3 = 1 THEN 1 + id % 70 ELSE id END AS key"
    with configured(spark, {"spark.sql.shuffle.partitions": "200"}):
        hot_keys = HotKeys.find(spark.range(21_000).selectExpr(key_expr), ["key"])
    replica_counts_df = (
        hot_keys.copy(spark.range(100).toDF("key")).groupBy("key").count()
    )
    assert_rows(
        replica_counts_df.filter("key IN (0, 1, 99)"), [(0, 512), (1, 8), (99, 1)]
    )


def test_small_lookup_is_broadcast_without_salting(spark, lookup):
    plan = physical_plan(skew_aware_join(skewed(spark, "7"), lookup, "key"))
    assert "BroadcastHashJoin" in plan and SALT_COLUMN not in plan


@pytest.mark.parametrize("how", ["left", "full"])
def test_small_parent_table_is_broadcast_in_outer_join(spark, lookup, how):
    children_df = skewed(spark, "NULL")
    with configured(spark, broadcast_threshold_conf("8k")):
        joined_df = join_optional_children(
            lookup, children_df, "key", keep_orphans=how == "full"
        )
        assert "BroadcastHashJoin" in physical_plan(
            joined_df
        ) and SALT_COLUMN not in physical_plan(joined_df)
        assert_rows(joined_df, lookup.join(children_df, "key", how).collect())


def test_large_lookup_is_prefiltered_only_by_small_key_set(spark):
    large_df = spark.range(3000)
    with configured(spark, broadcast_threshold_conf("8k")):
        assert_rows(prefilter_lookup(large_df, spark.range(-1, 2)), [(0,), (1,)])
        assert prefilter_lookup(large_df, large_df) is large_df


def test_measured_size_reflects_filter_selectivity(spark):
    large_df = spark.range(30_000, numPartitions=1)
    with configured(spark, broadcast_threshold_conf("8k")):
        assert not is_small(large_df.filter("id < 5"))
        assert is_small(measured(large_df.filter("id < 5"), "few"))
        assert not is_small(measured(large_df.filter("id > 5"), "many"))


@pytest.mark.parametrize(
    "threshold, small", [("8191", False), ("8192b", True), ("7k", False), ("1MB", True)]
)
def test_broadcast_threshold_accepts_size_units(spark, threshold, small):
    with configured(spark, broadcast_threshold_conf(threshold)):
        assert is_small(spark.range(1024)) is small


def test_rejects_join_type_that_preserves_lookup_side(lookup):
    with pytest.raises(ValueError, match="how must be"):
        skew_aware_join(lookup, lookup, "key", "full")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_small_file_with_high_row_count_is_not_broadcast(spark, how):
    ids_df = materialize(spark.range(40_000, numPartitions=1).toDF("key"), "ids")
    df = spark.range(39_000, 139_000).toDF("key")
    with configured(spark, broadcast_threshold_conf("250k")):
        assert is_small(ids_df)
        joined_df = skew_aware_join(df, ids_df, "key", how)
        assert "Broadcast" not in physical_plan(joined_df)
        assert joined_df.count() == df.join(ids_df, "key", how).count()
        assert "Broadcast" in physical_plan(
            skew_aware_join(df, ids_df.filter("key < 9"), "key", how)
        )


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("key", ["7", "id % 400"])
def test_join_preserves_parallelism_estimated_from_row_count(
    spark, lookup, monkeypatch, key
):
    monkeypatch.setattr(sizes, "_ROWS_PER_TASK", 30)
    df = skewed(spark, key)
    joined_df = skew_aware_join(df, lookup, "key", tasks=sizes.estimate_task_count(df))
    assert joined_df.rdd.getNumPartitions() >= 100
    assert_rows(joined_df, df.join(lookup, "key").select(joined_df.columns).collect())
