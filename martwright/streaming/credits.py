"""Streaming ingestion of movie credits, using the same rules as the mart build."""

from functools import cached_property, partial
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from martwright.concurrency import run_for_each, run_concurrently
from martwright.operators.joins import skew_aware_join, prefilter_lookup
from martwright.operators.ranking import deduplicate_by_key
from martwright.sources.storage import materialize
from martwright.streaming.deliveries import start_merge_stream
from martwright.streaming.running_table import IncrementalTable

KEY = ["tconst", "nconst"]


class CreditIngestor:
    """Maintains the first-billed credit for each person and title under ``location``.

    Credits that match both a person and a title go to the ``accepted`` table, and the rest go to
    ``rejected`` with a reason. ``people`` and ``titles`` must be static and have unique IDs.
    """

    SCHEMA = """tconst string, nconst string, ordering bigint, category string, job string,
        status string"""

    def __init__(
        self, spark: SparkSession, location: str, people: DataFrame, titles: DataFrame
    ):
        self.checkpoint = join(location, "checkpoint")
        self.lookups = {
            "nconst": people.select("nconst", lit(True).alias("person_known")),
            "tconst": titles.select("tconst", lit(True).alias("title_known")),
        }
        self.accepted, self.rejected = (
            IncrementalTable(
                spark, join(location, name), self.SCHEMA, KEY, _keep_first_billed
            )
            for name in ("accepted", "rejected")
        )

    def start(self, credits: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume ingesting a stream of raw credits."""
        projected_df = credits.select(*KEY, "ordering", "category", "job")
        merge = partial(self._merge, self._stored_lookups)
        return start_merge_stream(projected_df, merge, self.checkpoint, interval)

    def read(self) -> DataFrame:
        """Return both accepted and rejected credits as of the last committed micro-batch."""
        return self.accepted.read().unionByName(self.rejected.read())

    @cached_property
    def _stored_lookups(self) -> dict[str, DataFrame]:
        """The ID lookup tables, materialized once instead of recomputed for each micro-batch."""
        spark = self.accepted.spark
        return run_for_each(
            spark, self.lookups, lambda key: materialize(self.lookups[key], key)
        )

    def _merge(
        self, lookups: dict[str, DataFrame], credits: DataFrame, batch_id: int
    ) -> None:
        """Route a micro-batch to the accepted and rejected tables. Each merge is idempotent."""
        validated_df = _with_status(credits, lookups).persist()
        is_accepted = col("status") == "accepted"
        try:
            run_concurrently(
                credits.sparkSession,
                lambda: self.accepted.merge(validated_df.filter(is_accepted), batch_id),
                lambda: self.rejected.merge(
                    validated_df.filter(~is_accepted), batch_id
                ),
            )
        finally:
            validated_df.unpersist()


def _with_status(credits: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    joined_df = credits
    for join_key, lookup_df in lookups.items():
        lookup_df = prefilter_lookup(lookup_df, credits.select(join_key))
        joined_df = skew_aware_join(
            joined_df, lookup_df, join_key, "left", profile=credits
        )
    status = (
        when(isnull("person_known"), "unknown_person")
        .when(isnull("title_known"), "unknown_title")
        .otherwise("accepted")
    )
    return joined_df.select(*credits.columns, status.alias("status"))


def _keep_first_billed(credits: DataFrame) -> DataFrame:
    return deduplicate_by_key(credits, KEY, ["ordering"])
