"""Sorted table copies that act as indexes, and a lookup that uses them for data skipping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col

from martwright.operators.joins import skew_aware_join
from martwright.operators.sorting import cluster_by, build_range_filter
from martwright.sources.storage import materialize
from martwright.sources.tables import Tables
from martwright.sources.warehouse import Layer

_COPIES = [("reviews", "author"), ("reviews", "app_id"), ("apps", "rating")]


def write_lookup_copies(source: Tables, layer: Layer) -> dict[str, DataFrame]:
    """Write ``reviews_by_author``, ``reviews_by_app_id`` and ``apps_by_rating``, keeping all rows.

    The latest record of each app is flagged ``is_current``, because a lookup by rating cannot tell
    from the rows it reads whether a record has been superseded.
    """
    app_records = source["apps"]
    latest = (
        app_records.dropna(subset="id")
        .groupBy("id")
        .agg(F.max("record_no").alias("newest"))
    )
    apps = skew_aware_join(app_records, latest, "id", "left")
    apps = apps.withColumn("is_current", col("record_no").eqNullSafe(col("newest")))
    tables = {"reviews": source["reviews"], "apps": apps.drop("newest")}
    copies = {
        f"{table}_by_{column}": cluster_by(
            tables[table], [asc_nulls_first(column), "record_no"]
        )
        for table, column in _COPIES
    }
    return layer.replace_all(copies)


def find_related_reviews(copies: Tables, author: str, min_rating: float) -> DataFrame:
    """Return all reviews of the apps reviewed by ``author`` and rated at least ``min_rating``.

    Each copy is filtered on its sort column, so Parquet can skip non-matching row groups.
    """
    reviewed_ids = (
        copies["reviews_by_author"].filter(col("author") == author).select("app_id")
    )
    apps = copies["apps_by_rating"].filter(
        (col("rating") >= min_rating) & col("is_current")
    )
    apps = apps.selectExpr("id AS app_id", "title", "rating")
    matched_apps = materialize(
        apps.join(reviewed_ids.distinct(), "app_id", "left_semi"), "found-apps"
    )
    candidates = copies["reviews_by_app_id"].filter(
        build_range_filter(matched_apps.select("app_id"))
    )
    is_own_review = col("author").eqNullSafe(author)
    return skew_aware_join(candidates, matched_apps, "app_id").withColumn(
        "own_review", is_own_review
    )
