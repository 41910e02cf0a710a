"""Incrementally maintained app and review aggregate tables, built from a stream of store records.

Both tables are independent of arrival order, and late records are never dropped.
"""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, try_divide
from pyspark.sql.streaming import StreamingQuery

from martwright.plans.app_store.tables import SCHEMAS, StoreRecords
from martwright.streaming.deliveries import start_merge_stream
from martwright.streaming.running_table import IncrementalTable


class ReviewTotals:
    """Review count, mean star rating and latest review date per app, stored under ``location``."""

    # Store the mean as a sum and a count, which are additive across micro-batches.
    SCHEMA = """app_id string, reviews_count bigint, star_sum double, starred bigint,
        last_posted_at date"""

    def __init__(self, spark: SparkSession, location: str):
        self.checkpoint = join(location, "checkpoint")
        folder = join(location, "totals")
        self.table = IncrementalTable(
            spark, folder, self.SCHEMA, ["app_id"], _merge_totals
        )

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume aggregating reviews from a stream of store records."""
        totals = (
            StoreRecords(records)["reviews"]
            .dropna(subset="app_id")
            .select(
                "app_id",
                lit(1).alias("reviews_count"),
                col("stars").alias("star_sum"),
                col("stars").isNotNull().cast("int").alias("starred"),
                col("posted_at").alias("last_posted_at"),
            )
        )
        return start_merge_stream(totals, self.table.merge, self.checkpoint, interval)

    def read(self) -> DataFrame:
        """Return the totals as of the last committed micro-batch."""
        rating = try_divide("star_sum", "starred").alias("rating")
        return self.table.read().select(
            "app_id", "reviews_count", rating, "last_posted_at"
        )


class AppCollection:
    """The latest record and version count for each app, stored under ``location``."""

    SCHEMA = f"record_no bigint, {SCHEMAS['apps']}, version_count bigint"

    def __init__(self, spark: SparkSession, location: str):
        self.checkpoint = join(location, "checkpoint")
        self.table = IncrementalTable(
            spark, join(location, "apps"), self.SCHEMA, ["id"], _keep_latest
        )

    def start(self, records: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume upserting apps from a stream of store records."""
        app_updates = StoreRecords(records)["apps"].dropna(subset="id")
        app_updates = app_updates.withColumn("version_count", lit(1))
        return start_merge_stream(
            app_updates, self.table.merge, self.checkpoint, interval
        )

    def read(self) -> DataFrame:
        """Return the apps as of the last committed micro-batch."""
        apps = self.table.read()
        return apps.select("id", *apps.drop("id").columns)


def _merge_totals(totals: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in ("reviews_count", "star_sum", "starred")
    )
    return totals.groupBy("app_id").agg(
        *sums, F.max("last_posted_at").alias("last_posted_at")
    )


def _keep_latest(lines: DataFrame) -> DataFrame:
    record = struct(*lines.drop("id", "version_count").columns)
    return (
        lines.groupBy("id")
        .agg(
            max_by(record, "record_no").alias("line"),
            F.sum("version_count").alias("version_count"),
        )
        .select("id", "line.*", "version_count")
    )
