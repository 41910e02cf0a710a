"""Tests for warehouse tables, views, text logs and scratch storage."""

import gzip
import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import assert_true, col, expr

from martwright.concurrency import run_concurrently
from martwright.functions.keys import random_key
from martwright.sources import storage
from martwright.sources.text_log import (
    append_and_log,
    read_text_shards,
    run_folder,
    write_text_shards,
)
from martwright.sources.warehouse import Buckets, Warehouse
from tests.support.compare import assert_rows
from tests.support.plans import physical_plan
from tests.support.sessions import NO_BROADCAST, configured


def inject_task_failure(df):
    """Add a filter that fails the Spark task processing the row with id 1."""
    return df.filter(assert_true(col("id") != 1, "lost on purpose").isNull())


def test_replace_can_read_from_target_table(spark, layer):
    original_df = layer.create("numbers", spark.range(3))
    layer.replace("numbers", layer["numbers"].selectExpr("id * 10 AS id"))
    assert_rows(
        spark.sql(f"SELECT id FROM {layer.database}.numbers"), [(0,), (10,), (20,)]
    )
    assert_rows(original_df, [(0,), (1,), (2,)])
    assert len(layer.superseded_folders("numbers")) == 1


def test_replace_allows_schema_change(spark, layer):
    layer.create("numbers", spark.range(1))
    layer.replace("numbers", layer["numbers"].selectExpr("string(id) AS label"))
    assert spark.table(layer.sql_name("numbers")).dtypes == [("label", "string")]


def test_create_rejects_existing_table(spark, layer):
    layer.create("numbers", spark.range(1))
    with pytest.raises(ValueError, match="already exists"):
        layer.create("numbers", spark.range(1))


def test_failed_write_leaves_table_unchanged(spark, layer):
    layer.create("numbers", spark.range(7, 8))
    for write in (layer.replace, layer.append):
        with pytest.raises(Exception, match="lost on purpose"):
            write("numbers", inject_task_failure(spark.range(4, numPartitions=4)))
        assert_rows(layer["numbers"], [(7,)])
    assert_rows(layer.replace("numbers", spark.range(1)), [(0,)])


def test_failed_create_leaves_no_table(spark, layer):
    with pytest.raises(Exception, match="lost on purpose"):
        layer.create("numbers", inject_task_failure(spark.range(4)))
    assert layer.lacking(["numbers"]) == ["numbers"]
    with pytest.raises(KeyError):
        layer["numbers"]


def test_tables_are_recovered_without_catalog_entries(spark, warehouse, layer):
    layer.create("numbers", spark.range(2))
    reopened = Warehouse(spark, warehouse.location, f"{warehouse.name}_again").layer(
        "tables"
    )
    assert_rows(spark.table(reopened.sql_name("numbers")), [(0,), (1,)])


def test_table_supports_concurrent_reads_after_restart(spark, warehouse, layer):
    layer.create("numbers", spark.range(2))
    reopened = Warehouse(spark, warehouse.location, f"{warehouse.name}_again").layer(
        "tables"
    )
    assert (
        run_concurrently(spark, *[lambda: reopened["numbers"].count()] * 8) == [2] * 8
    )


@pytest.mark.parametrize("buckets", [None, Buckets("id", 2)], ids=["plain", "bucketed"])
def test_loads_with_same_warehouse_name_are_isolated(
    spark, warehouse, tmp_path, buckets
):
    loads = [
        Warehouse(spark, str(tmp_path / day), warehouse.name)
        for day in ("first", "second")
    ]
    for row_count, load in enumerate(loads, start=1):
        load.layer("tables").create("numbers", spark.range(row_count), buckets)
    assert [load.layer("tables")["numbers"].count() for load in loads] == [1, 2]


def test_replace_does_not_drop_managed_table(spark, layer):
    spark.range(2).write.saveAsTable(f"{layer.database}.theirs")
    with pytest.raises(ValueError, match="not an external table"):
        layer.replace("theirs", spark.range(1))
    assert spark.table(f"{layer.database}.theirs").count() == 2


def test_append_resolves_columns_by_name_against_declared_schema(spark, warehouse):
    layer = warehouse.layer(
        "typed", schemas={"films": "title string, day date, votes bigint"}
    )
    layer.append("films", spark.sql("SELECT '2001-5-4' AS day, 'Dawn' AS title"))
    layer.append("films", spark.sql("SELECT 3 AS votes"))
    expected = [("Dawn", date(2001, 5, 4), None), (None, None, 3)]
    assert_rows(spark.table(layer.sql_name("films")), expected)
    with pytest.raises(ValueError, match="stray"):
        layer.append("films", spark.sql("SELECT 1 AS stray"))


@pytest.mark.parametrize("buckets", [None, Buckets("id", 2)], ids=["plain", "bucketed"])
def test_append_does_not_commit_orphaned_task_output(spark, layer, tmp_path, buckets):
    layer.create("numbers", spark.range(1), buckets)
    version_dir = next(tmp_path.glob("warehouse/tables/numbers/*"))
    orphaned_task_dir = (
        version_dir / "_temporary" / "0" / "task_202101010000_0001_m_000000"
    )
    spark.range(5, 6).write.parquet(str(orphaned_task_dir))
    assert_rows(layer.append("numbers", spark.range(5, 6)), [(0,), (5,)])


@pytest.mark.usefixtures("without_broadcast")
def test_bucketed_join_avoids_shuffle_after_restart(spark, warehouse, layer):
    for name in ("left", "right"):
        bucketed_df = layer.create(
            name, spark.range(100, numPartitions=5), Buckets("id", 8)
        )
        assert len(bucketed_df.inputFiles()) == 8
    reopened = Warehouse(spark, warehouse.location, f"{warehouse.name}_again").layer(
        "tables"
    )
    joined_df = reopened["left"].join(reopened["right"], "id")
    assert_rows(joined_df, spark.range(100).collect())
    assert "Exchange" not in physical_plan(joined_df)
    assert [table.name for table in spark.catalog.listTables(layer.database)] == [
        "left",
        "right",
    ]


def test_replace_allows_bucket_spec_change(spark, layer):
    versions = []
    bucket_specs = [None, Buckets("id", 2), Buckets("id", 2), Buckets("id", 3), None]
    for index, buckets in enumerate(bucket_specs):
        versions.append(layer.replace("numbers", spark.range(index + 9), buckets))
        assert_rows(
            spark.table(layer.sql_name("numbers")).filter("id IN (4, 7)"), [(4,), (7,)]
        )
    assert [version.count() for version in versions] == [9, 10, 11, 12, 13]


def test_empty_bucketed_table_preserves_schema(spark, warehouse, layer):
    layer.create("numbers", spark.range(0), Buckets("id", 4))
    assert Warehouse(spark, warehouse.location).layer("tables")["numbers"].columns == [
        "id"
    ]


def test_append_to_bucketed_table_only_adds_files(spark, layer):
    original_files = layer.create(
        "numbers", spark.range(99), Buckets("id", 4)
    ).inputFiles()
    table_df = layer.append("numbers", spark.range(7, 8))
    assert (
        set(original_files) < set(table_df.inputFiles())
        and len(table_df.inputFiles()) == 5
    )
    counts_df = table_df.groupBy("id").count()
    assert_rows(counts_df.filter("count > 1"), [(7, 2)])
    assert "Exchange" not in physical_plan(counts_df)


def test_only_tables_above_broadcast_threshold_are_bucketed(spark):
    assert Buckets.unless_small(spark.range(9), "id") is None
    with configured(spark, NO_BROADCAST):
        assert Buckets.unless_small(spark.range(9), "id") == Buckets("id", 8)


def test_view_reflects_source_table_changes(spark, warehouse, layer):
    reports = warehouse.layer("reports")
    layer.create("numbers", spark.range(3))
    query = f"SELECT count(*) AS n FROM {layer.sql_name('numbers')}"
    assert_rows(reports.publish_view("total", query), [(3,)])
    layer.append("numbers", spark.range(2))
    assert_rows(reports.view("total"), [(5,)])
    layer.replace("numbers", spark.range(1))
    assert_rows(reports.view("total"), [(1,)])
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        reports.publish_view("total", query, replace=False)


def test_location_supports_spaces_and_quotes(spark, tmp_path):
    layer = Warehouse(spark, str(tmp_path / "it's my mart")).layer("tables")
    layer.create("numbers", spark.range(3))
    layer.replace("numbers", spark.range(1))
    assert_rows(spark.table(layer.sql_name("numbers")), [(0,)])


@pytest.mark.parametrize("name", ["../up", "a b", "a`b", ""])
def test_table_names_must_be_identifiers(spark, layer, name):
    with pytest.raises(ValueError, match="Not a valid"):
        layer.replace(name, spark.range(1))


def test_table_and_log_get_the_same_random_keys(spark, layer, tmp_path):
    logged = []
    for _ in range(2):
        df = spark.range(3).select(random_key().alias("key"), expr("int(NULL) AS gap"))
        log_dir = run_folder(str(tmp_path / "logs"))
        append_and_log(layer, "keys", df, log_dir)
        shards = Path(log_dir, "keys").glob("part-*")
        logged += [
            json.loads(line)
            for shard in shards
            for line in shard.read_text().splitlines()
        ]
    assert len(logged) == 6
    assert_rows(layer["keys"], [(record["key"], record["gap"]) for record in logged])


def test_materialize_writes_to_shared_directory(spark):
    df, row_count = storage.materialize_counted(spark.range(5), "numbers")
    shared_dir = storage.qualify_path(spark, storage.shared_folder(spark))
    assert row_count == df.count() == 5
    assert all(
        storage.qualify_path(spark, file).startswith(shared_dir)
        for file in df.inputFiles()
    )


def test_scratch_cleanup_only_removes_directories_created_in_context(spark):
    def write_scratch_data():
        scratch_dir = storage.scratch_folder(spark, "numbers")
        storage.write_folder(spark.range(1), scratch_dir)
        return scratch_dir

    existing_dir = write_scratch_data()
    with storage.clearing_scratch(spark):
        scoped_dirs = [
            write_scratch_data(),
            *run_concurrently(spark, write_scratch_data),
        ]
        assert all(storage.is_committed(spark, path) for path in scoped_dirs)
    assert not any(storage.is_committed(spark, path) for path in scoped_dirs)
    assert storage.is_committed(spark, existing_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_directory(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
    session = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert storage.shared_folder(session) == "hdfs:///shared"


def test_concurrent_actions_inherit_local_properties_and_finish_if_one_fails(spark):
    sc, captured_values = spark.sparkContext, []

    def capture_team_property():
        captured_values.append(sc.getLocalProperty("team"))

    sc.setLocalProperty("team", "mart")
    try:
        with pytest.raises(ZeroDivisionError):
            run_concurrently(spark, lambda: 1 / 0, capture_team_property)
    finally:
        sc.setLocalProperty("team", None)
    assert captured_values == ["mart"]


@pytest.mark.usefixtures("without_broadcast")
def test_large_table_is_logged_as_gzipped_json_lines(spark, tmp_path):
    write_text_shards(spark.range(3), str(tmp_path), "ids")
    shards = sorted(tmp_path.glob("ids/part-*"))
    json_lines = b"".join(gzip.decompress(shard.read_bytes()) for shard in shards)
    assert json_lines == b'{"id":0}\n{"id":1}\n{"id":2}\n'
    assert_rows(
        read_text_shards(spark, str(tmp_path), "ids", "id bigint"), [(0,), (1,), (2,)]
    )
