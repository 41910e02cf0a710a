"""Tests for deduplication, filtering, sampling, sorting and row numbering."""

import hashlib
from collections import Counter
from itertools import chain
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql.functions import expr

from martwright.operators.ranking import (
    above_group_mean,
    latest_per_key,
    deduplicate_by_key,
    random_draws,
    deterministic_sample,
)
from martwright.operators.sorting import cluster_by, with_sort_position
from martwright.operators.unions import union_all
from tests.support.compare import assert_rows
from tests.support.plans import physical_plan
from tests.support.sessions import NO_COALESCING, configured


def test_deduplication_keeps_one_whole_row_per_key_with_nulls_last(spark):
    rows = [("a", None, 1), ("a", 2, 9), ("a", 3, 0)]
    rows += [(None, 5, 5), (None, 4, None), (None, 4, None)]
    deduped_df = deduplicate_by_key(
        spark.createDataFrame(rows, "key string, x int, y int"), ["key"]
    )
    assert_rows(deduped_df, [("a", 2, 9), (None, 4, None)])
    assert_rows(deduplicate_by_key(deduped_df, ["key"]), deduped_df.collect())
    assert_rows(
        deduplicate_by_key(deduped_df.select("key"), ["key"]), [("a",), (None,)]
    )


def test_partial_deduplication_runs_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).selectExpr("id % 3 AS key", "id")
    assert "row_number(), 1, Partial" in physical_plan(deduplicate_by_key(df, ["key"]))


def test_latest_per_key_preserves_nulls_in_latest_record(spark):
    rows = [("a", 1, "old"), ("a", 2, None), (None, 3, "no id")]
    df = spark.createDataFrame(rows, "id string, version int, title string")
    assert_rows(latest_per_key(df, "id", "version"), [("a", 2, None)])


def test_above_group_mean_excludes_values_equal_to_mean(spark):
    rows = [("a", 4.0), ("a", 6.0), ("a", 8.0), ("a", None), (None, 1.0), (None, 9.0)]
    rows += [("b", 0.7)] * 3
    df = spark.createDataFrame(rows, "kind string, value double")
    assert_rows(above_group_mean(df, "kind", "value"), [("a", 8.0)])


def test_deterministic_sample_ignores_row_order(spark):
    keys_df = spark.range(100).selectExpr("string(id) AS key")
    expected = sorted(
        map(str, range(100)), key=lambda key: hashlib.sha1(key.encode()).digest()
    )[:5]
    for df in (keys_df, keys_df.repartition(7)):
        assert_rows(deterministic_sample(df, "key", 5), [(key,) for key in expected])


def test_random_draws_are_numbered_and_without_replacement(spark):
    sampled_rows = random_draws(spark.range(4), "id", n=10, seed=1).collect()
    assert [row.draw_no for row in sampled_rows] == [1, 2, 3, 4]
    assert sorted(row.id for row in sampled_rows) == [0, 1, 2, 3]


def test_random_draws_are_uniformly_distributed(spark):
    df = spark.range(1000, numPartitions=2)
    samples_df = union_all(
        random_draws(df, "id", n=100, seed=seed) for seed in range(10)
    )
    quartile_counts = Counter(row.id // 250 for row in samples_df.collect())
    assert all(200 < quartile_counts[quartile] < 300 for quartile in range(4))


def create_skewed_authors_df(spark):
    author = expr(
        "CASE WHEN id % 2 = 0 THEN 'm' WHEN id % 5 > 0 THEN char(65 + id % 58) END"
    )
    return spark.range(1000).select(author.alias("author"), "id")


def sort_by_author(rows):
    return sorted(map(tuple, rows), key=lambda row: (row[0] or "", row[1]))


def test_clustered_files_cover_consecutive_ranges_and_split_hot_key(spark, layer):
    with configured(spark, NO_COALESCING):
        clustered_df = layer.replace(
            "by_author", cluster_by(create_skewed_authors_df(spark), ["author", "id"])
        )
    tables = [
        pq.read_table(urlparse(file).path) for file in sorted(clustered_df.inputFiles())
    ]
    rows_by_file = [
        [tuple(row.values()) for row in table.to_pylist()] for table in tables
    ]
    assert list(chain(*rows_by_file)) == sort_by_author(
        create_skewed_authors_df(spark).collect()
    )
    assert max(map(len, rows_by_file)) < 250


def test_sort_positions_span_files_without_single_partition(spark):
    with configured(
        spark, {**NO_COALESCING, "spark.sql.files.maxRecordsPerFile": "40"}
    ):
        numbered_df = with_sort_position(
            create_skewed_authors_df(spark), ["author", "id"], "place"
        )
    expected = sort_by_author(create_skewed_authors_df(spark).collect())
    assert_rows(
        numbered_df,
        [(*row, position) for position, row in enumerate(expected, start=1)],
    )
    assert "SinglePartition" not in physical_plan(numbered_df)
