"""Streaming jobs count each row exactly once despite out-of-order data, restarts and replays."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from martwright.plans.app_store.tables import RECORD_SCHEMA
from martwright.plans.movies.staging import SCHEMAS
from martwright.retention import find_expired_folders
from martwright.streaming.app_store import AppCollection, ReviewTotals
from martwright.streaming.credits import CreditIngestor
from martwright.streaming.deliveries import read_parquet_stream
from martwright.streaming.running_table import (
    IncrementalTable,
    SnapshotPolicy,
    superseded_folders,
)
from tests.support.compare import assert_rows
from tests.support.plans import physical_plan
from tests.support.sessions import configured


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the source directory, then run a job from its checkpoint until caught up."""

    def append_and_process(job, schema, rows):
        source_dir = str(tmp_path / "inbox")
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(
            source_dir
        )
        job.start(
            read_parquet_stream(spark, source_dir, schema, files_per_batch=1)
        ).awaitTermination()

    return append_and_process


def create_running_count_table(spark, folder, policy=SnapshotPolicy()):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return IncrementalTable(
        spark, str(folder), "key bigint, n bigint", ["key"], sum_by_key, policy
    )


def create_unit_counts_df(spark, start, end):
    return spark.range(start, end).selectExpr("id AS key", "1 AS n")


def test_late_and_undated_reviews_are_counted_across_restarts(spark, tmp_path, deliver):
    def make_review(app_id, stars=None, year=None):
        posted_at = year and date(year, 1, 1)
        return {
            "file_name": "reviews",
            "app_id": app_id,
            "stars": stars,
            "posted_at": posted_at,
        }

    batches = [
        [
            make_review("a", 5, 2021),
            make_review("b"),
            make_review(None, 3),
            {"file_name": "apps", "app_id": "a"},
        ],
        [],
        [make_review("a", 2, 2012), make_review("a", 2, 2012), make_review("a")],
    ]
    for rows in batches:
        deliver(ReviewTotals(spark, str(tmp_path)), RECORD_SCHEMA, rows)
    expected = [("a", 4, 3.0, date(2021, 1, 1)), ("b", 1, None, None)]
    assert_rows(ReviewTotals(spark, str(tmp_path)).read(), expected)


def test_stale_app_record_is_counted_but_does_not_overwrite_latest(
    spark, tmp_path, deliver
):
    def make_app(record_no, app_id, title):
        return {
            "record_no": record_no,
            "file_name": "apps",
            "id": app_id,
            "title": title,
        }

    apps = AppCollection(spark, str(tmp_path))
    deliver(
        apps,
        RECORD_SCHEMA,
        [make_app(5, "a", None), make_app(1, "b", "old"), make_app(2, None, "none")],
    )
    deliver(apps, RECORD_SCHEMA, [make_app(3, "a", "stale"), make_app(4, "b", "new")])
    current_df = apps.read().select("id", "record_no", "title", "version_count")
    assert_rows(current_df, [("a", 5, None, 2), ("b", 4, "new", 2)])


def test_batch_replay_after_merge_is_idempotent(spark, tmp_path, deliver, monkeypatch):
    original_merge = IncrementalTable.merge
    review = {"file_name": "reviews", "app_id": "a"}

    def merge_then_fail(table, batch_df, batch_id):
        original_merge(table, batch_df, batch_id)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(IncrementalTable, "merge", merge_then_fail)
        deliver(ReviewTotals(spark, str(tmp_path)), RECORD_SCHEMA, [review] * 3)
    totals = ReviewTotals(spark, str(tmp_path))
    deliver(totals, RECORD_SCHEMA, [review])
    assert_rows(totals.read(), [("a", 4, None, None)])


def test_credit_ingestion_recovers_from_failure_between_table_merges(
    spark, tmp_path, deliver, monkeypatch
):
    def make_credit(tconst, ordering, nconst, category=None):
        return tconst, ordering, nconst, category, None, None

    original_merge = IncrementalTable.merge
    schema = SCHEMAS["title_principals"]
    people_df = spark.sql("SELECT 'ana' AS nconst")
    titles_df = spark.sql("SELECT 'dawn' AS tconst")
    ingestor = CreditIngestor(spark, str(tmp_path), people_df, titles_df)

    def fail_on_rejected_table(table, batch_df, batch_id):
        if table is ingestor.rejected:
            raise RuntimeError("stopped")
        original_merge(table, batch_df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(IncrementalTable, "merge", fail_on_rejected_table)
        deliver(
            ingestor,
            schema,
            [make_credit("dawn", 4, "ana", "writer"), make_credit("dusk", 1, "bob")],
        )
    deliver(
        ingestor,
        schema,
        [make_credit("dawn", 2, "ana"), make_credit("dusk", 2, "ana")] * 2,
    )

    assert_rows(ingestor.accepted.read(), [("dawn", "ana", 2, None, None, "accepted")])
    rejected_df = ingestor.rejected.read().select("tconst", "nconst", "status")
    assert_rows(
        rejected_df,
        [("dusk", "bob", "unknown_person"), ("dusk", "ana", "unknown_title")],
    )


def test_small_batches_do_not_rewrite_large_table(spark, tmp_path):
    table = create_running_count_table(
        spark, tmp_path, SnapshotPolicy(max_change_folders=2)
    )
    assert_rows(table.read(), [])
    table.merge(create_unit_counts_df(spark, 0, 5000), 0)
    for batch_id in (1, 2, 3):
        table.merge(create_unit_counts_df(spark, 4999, 5001), batch_id)
        expected = [(4998, 1), (4999, 1 + batch_id), (5000, batch_id)]
        assert_rows(table.read().filter("key >= 4998"), expected)
    folder_types = [folder.name.split("-")[1] for folder in sorted(tmp_path.iterdir())]
    assert folder_types == ["snapshot", "changes", "changes", "snapshot"]
    expected_superseded = [str(folder) for folder in sorted(tmp_path.iterdir())[:3]]
    assert (
        superseded_folders(spark, str(tmp_path), kept_snapshots=1)
        == expected_superseded
    )


def test_folder_count_for_current_run_stays_bounded(spark, tmp_path):
    create_running_count_table(spark, tmp_path / "counts").merge(
        create_unit_counts_df(spark, 0, 3), 0
    )
    (previous_run_folder,) = (tmp_path / "counts").iterdir()
    table = create_running_count_table(spark, tmp_path / "counts")
    for batch_id in range(1, 14):
        table.merge(create_unit_counts_df(spark, 0, 3), batch_id)
        assert len(list((tmp_path / "counts").iterdir())) <= 1 + 4
    assert_rows(table.read(), [(0, 14), (1, 14), (2, 14)])
    assert find_expired_folders(spark, str(tmp_path), kept_versions=2) == [
        f"file:{previous_run_folder}"
    ]


def test_reading_small_change_set_does_not_shuffle_unchanged_rows(spark, tmp_path):
    table = create_running_count_table(spark, tmp_path)
    table.merge(create_unit_counts_df(spark, 0, 5000), 0)
    table.merge(create_unit_counts_df(spark, 4999, 5001), 1)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        df = table.read()
        assert "LeftAnti, BuildRight" in physical_plan(df)
        assert_rows(df, [(key, 1 + (key == 4999)) for key in range(5001)])


def test_merge_rejects_batches_from_different_checkpoint(spark, tmp_path):
    table = create_running_count_table(spark, tmp_path)
    for batch_id in (0, 1):
        table.merge(create_unit_counts_df(spark, 0, 1), batch_id)
    for batch_id in (0, 3):
        with pytest.raises(ValueError, match="checkpoint"):
            table.merge(create_unit_counts_df(spark, 0, 1), batch_id)
