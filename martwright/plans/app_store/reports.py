"""App store reports. Input apps, categories and plans must already be deduplicated by id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc_nulls_last, isnull

from martwright.operators.joins import skew_aware_join, join_optional_children
from martwright.operators.ranking import MEAN_DECIMALS
from martwright.operators.unions import union_labelled
from martwright.plans.app_store.tables import APP_ID_COLUMNS
from martwright.sources.storage import measured
from martwright.sources.tables import Tables


def most_reviewed(apps: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` apps by ``reviews_count``."""
    return (
        apps.select("id", "title", "developer", "rating", "reviews_count")
        .orderBy(desc_nulls_last("reviews_count"), "id")
        .limit(k)
    )


def apps_by_category(
    categories: DataFrame, links: DataFrame, apps: DataFrame
) -> DataFrame:
    """Join categories to their linked apps, deduplicating repeated links."""
    pairs = links.select("category_id", "app_id")
    category_links = skew_aware_join(
        pairs, _category_titles(categories), "category_id"
    ).distinct()
    app_details = apps.select(
        col("id").alias("app_id"),
        "title",
        "developer",
        "url",
        "rating",
        "reviews_count",
    )
    joined = skew_aware_join(category_links, app_details, "app_id", profile=pairs)
    return joined.select("category_id", "category_title", *app_details.columns)


def reconcile_categories(categories: DataFrame, links: DataFrame) -> DataFrame:
    """Full outer join categories and links, keeping unused categories and orphan links."""
    titles = _category_titles(categories).withColumn("key", col("category_id"))
    keyed_links = links.select(
        col("category_id").alias("key"),
        col("record_no").alias("link_record_no"),
        col("category_id").alias("link_category_id"),
        "app_id",
    )
    return join_optional_children(titles, keyed_links, "key", keep_orphans=True).drop(
        "key"
    )


def features_of_plans(
    features: DataFrame, plans: DataFrame, price_above: float
) -> DataFrame:
    """Return the features of plans that cost more than ``price_above``, with the plan price."""
    paid_plans = plans.filter(col("price") > price_above).selectExpr(
        "id AS pricing_plan_id", "price"
    )
    return skew_aware_join(features.drop("app_id"), paid_plans, "pricing_plan_id")


def reviews_by_author(
    reviews: DataFrame, apps: DataFrame, author: str, min_rating: float
) -> DataFrame:
    """Return an author's reviews of apps rated at least ``min_rating``, with the app details."""
    author_reviews = measured(reviews.filter(col("author") == author), "reviews")
    well_rated = apps.filter(col("rating") >= min_rating).select(
        col("id").alias("app_id"), "title", "developer", "rating", "reviews_count"
    )
    return skew_aware_join(author_reviews, well_rated, "app_id")


def find_stale_review_stats(
    apps: DataFrame, reviews: DataFrame, rating_tolerance: float
) -> DataFrame:
    """Return apps whose stored review count or rating differs from their aggregated reviews."""
    actual_stats = reviews.groupBy(col("app_id").alias("id")).agg(
        count("*").alias("actual_count"), avg("stars").alias("actual_rating")
    )
    # The tolerance is inclusive: a mean exactly halfway between two rounded ratings matches both.
    excess = F.abs(col("rating") - col("actual_rating")) - rating_tolerance
    rating_differs = coalesce(
        excess > 10.0**-MEAN_DECIMALS,
        isnull("rating") != isnull("actual_rating"),
    )
    return (
        apps.join(actual_stats, "id", "left")
        .fillna({"actual_count": 0})
        .filter(~col("reviews_count").eqNullSafe(col("actual_count")) | rating_differs)
        .select(
            "id", "title", "reviews_count", "actual_count", "rating", "actual_rating"
        )
    )


def get_app_record_index(tables: Tables) -> DataFrame:
    """Return the ``record_no``, ``file_name`` and ``app_id`` of every app and child record."""
    records_by_table = {
        name: tables[name].select("record_no", col(column).alias("app_id"))
        for name, column in APP_ID_COLUMNS.items()
    }
    return union_labelled(records_by_table, "file_name").select(
        "record_no", "file_name", "app_id"
    )


def _category_titles(categories: DataFrame) -> DataFrame:
    titles = categories.selectExpr("id AS category_id", "title AS category_title")
    return measured(titles, "categories")
