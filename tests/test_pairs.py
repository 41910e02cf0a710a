"""Compare the pair operators with brute-force reference implementations."""

import random
from collections import Counter
from itertools import permutations, product

import pytest

from martwright.operators.pairs import (
    first_matches,
    first_pairs_within_groups,
    find_cooccurring_pairs,
)
from tests.support.compare import assert_rows
from tests.support.plans import recording_writes, run_and_capture_writes


@pytest.mark.parametrize("seed, k", [(0, 1), (1, 7), (2, 40), (3, 900)])
def test_first_matches_equals_top_k_of_brute_force_join(spark, seed, k):
    rng, values = random.Random(seed), [0, 1, 2, None]
    left_rows = [tuple(rng.choices(values, k=3)) for _ in range(40)]
    right_rows = [(rng.choice([1, 2, 3, None]), rng.choice(values)) for _ in range(20)]
    pairs = [
        (early, left_key, middle, late)
        for (early, left_key, late), (right_key, middle) in product(
            left_rows, right_rows
        )
        if left_key is not None and left_key == right_key
    ]
    pairs.sort(key=lambda pair: [(value is None, value) for value in pair])

    sort_columns = ["early", "key", "middle", "late"]
    left_df = spark.createDataFrame(left_rows, "early int, key int, late int")
    right_df = spark.createDataFrame(right_rows, "key int, middle int")
    top_k_df = first_matches(left_df, right_df, "key", sort_columns, k)
    assert_rows(top_k_df.select(sort_columns), pairs[:k], ordered=True)


def test_first_matches_rejects_sort_order_that_prevents_pruning(spark):
    left_df = spark.sql("SELECT 1 AS key, 2 AS a")
    right_df = spark.sql("SELECT 1 AS key, 2 AS b")
    with pytest.raises(ValueError, match="must reach key"):
        first_matches(left_df, right_df, "key", ["a", "b", "key"], 3)


def test_first_matches_handles_hot_key_on_both_sides(spark):
    left_df, right_df = (
        spark.range(300_000).selectExpr("1 AS key", f"id AS {name}") for name in "ab"
    )
    top_k_df = first_matches(left_df, right_df, "key", ["a", "key", "b"], 2)
    assert_rows(top_k_df.select("a", "b"), [(0, 0), (0, 1)], ordered=True)


@pytest.mark.parametrize("groups", [1, 4, 25, 200])
def test_first_pairs_match_top_k_of_all_pairs(spark, groups):
    rng = random.Random(groups)
    members = [(key, rng.choice([None, *range(groups)])) for key in range(40)]
    pairs = [
        (a, b)
        for (a, group_a), (b, group_b) in permutations(members, 2)
        if group_a is not None and group_a == group_b
    ]
    pairs.sort(key=lambda pair: (-pair[0], pair[1]))
    members_df = spark.createDataFrame(members, "key int, place int")
    top_k_df = first_pairs_within_groups(members_df, "place", "key", 10)
    assert_rows(top_k_df.select("key", "partner"), pairs[:10], ordered=True)


@pytest.mark.parametrize(
    "small_group, block_size", [(100, 100), (4, 100), (4, 3), (0, 2)]
)
def test_cooccurring_pairs_match_brute_force(spark, small_group, block_size):
    rng = random.Random(small_group + block_size)
    casts = [
        rng.sample(range(25), rng.choice([1, 2, 3, 4, 6, 6, 15])) for _ in range(30)
    ]
    pair_counts = Counter(pair for cast in casts for pair in permutations(cast, 2))
    credits = [(title, person) for title, cast in enumerate(casts) for person in cast]
    credits += [*credits[:20], (None, 1), (None, 2), (0, None), (1, None)]

    credits_df = spark.createDataFrame(credits, "title int, person int")
    pairs_df = find_cooccurring_pairs(
        credits_df, "title", "person", small_group, block_size
    )
    assert_rows(
        pairs_df, [(*pair, count) for pair, count in pair_counts.items() if count > 1]
    )


def test_large_group_is_counted_without_generating_all_pairs(spark):
    large_group_df = spark.range(200_000).selectExpr("0 AS title", "id AS person")
    small_groups_df = spark.createDataFrame(
        [(1, 5), (1, 6), (2, 5), (2, 6), (3, 7), (3, -1)], large_group_df.schema
    )
    assert_rows(
        find_cooccurring_pairs(
            large_group_df.union(small_groups_df), "title", "person"
        ),
        [(5, 6, 3), (6, 5, 3)],
    )


def test_only_large_group_members_are_materialized(spark):
    small_groups_df = spark.range(4000).selectExpr(
        "id div 2 AS title", "id % 2000 AS person"
    )
    duplicates_df = spark.range(500).selectExpr("0L", "0L")
    large_group_df = spark.range(40).selectExpr("-1L", "id")
    credits_df = small_groups_df.union(duplicates_df).union(large_group_df)
    with recording_writes():
        pairs_df, written_dfs = run_and_capture_writes(
            lambda: find_cooccurring_pairs(credits_df, "title", "person")
        )
    assert max(df.count() for df in written_dfs) == 2 + 40
    assert_rows(
        pairs_df, [(person, person ^ 1, 2 + (person < 40)) for person in range(2000)]
    )
