"""App store jobs that run on a directory containing ``store_records.parquet``."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.operators.differences import changed_rows
from martwright.operators.integrity import check_constraints
from martwright.operators.sorting import with_stored_position
from martwright.plans.app_store import changes, documents, flow, lookups, reports
from martwright.plans.app_store.tables import (
    APP_ID_COLUMNS,
    CONSTRAINTS,
    StoreRecords,
    get_latest_records,
    write_tables,
)
from martwright.sources.storage import scratch_folder
from martwright.sources.warehouse import Layer, Warehouse

logger = logging.getLogger(__name__)

# The review author that the single-author queries filter on.
AUTHOR = "Quillo Vantry Goods"


# Table operations


def app_store_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store, add apps, halve prices, delete apps, add reviews, and summarize each app."""
    result = flow.run_store_flow(spark, data_dir, scratch_folder(spark, "warehouse"))
    for row in result.ledger.filter("inserted + updated + deleted > 0").collect():
        logger.info(
            "Change %s, table %s: %d rows inserted, %d updated, %d deleted", *row
        )
    for row in result.violations.select("constraint_name", "violations").collect():
        logger.info("Foreign key %s: %d violations", *row)
    return flow.app_summaries(result.tables)


def app_store_foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each of the store's five foreign keys."""
    return check_constraints(StoreRecords.read(spark, data_dir), CONSTRAINTS)


def store_add_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add incoming apps to the initial load; return validation results and child row counts."""
    records = StoreRecords.read(spark, data_dir)
    layer = _load_tables(spark, records.first_load(), [*APP_ID_COLUMNS, "categories"])
    result = changes.add_apps(layer, records.later_deliveries())
    logger.info("Rows inserted: %s", result.inserted)
    return changes.with_part_counts(result.verdicts, layer)


def store_halve_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Halve every paid plan's price in the stored table and return that table."""
    layer = _load_tables(spark, StoreRecords.read(spark, data_dir), ["pricing_plans"])
    updated_count = changes.scale_paid_prices(layer, 0.5)
    logger.info("Plans updated: %d", updated_count)
    return layer["pricing_plans"]


def store_delete_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete the apps with a ``reviews_count`` of 0 and list the remaining records."""
    layer = _load_tables(spark, StoreRecords.read(spark, data_dir), APP_ID_COLUMNS)
    unreviewed_apps = get_latest_records(layer["apps"]).filter(
        col("reviews_count") == 0
    )
    deleted_counts = changes.delete_apps(layer, unreviewed_apps)
    logger.info("Rows deleted: %s", deleted_counts)
    return reports.get_app_record_index(layer)


def app_store_append_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming reviews and apps into the initial load; return apps with updated stats."""
    records = StoreRecords.read(spark, data_dir)
    layer = _load_tables(spark, records.first_load(), ["apps", "reviews"])
    incoming = records.later_deliveries()
    apps = changes.append_reviews(layer, incoming["reviews"], incoming["apps"])
    return apps.select("id", "title", "rating", "reviews_count", "refreshed")


def app_store_sorted_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted lookup copies and read back the reviews by author with their positions."""
    layer = Warehouse.scratch(spark).layer("store")
    copies = lookups.write_lookup_copies(StoreRecords.read(spark, data_dir), layer)
    return with_stored_position(copies["reviews_by_author"], "sort_position")


def app_store_sorted_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the sorted copies for all reviews of the 5-star apps that ``AUTHOR`` reviewed."""
    layer = Warehouse.scratch(spark).layer("store")
    lookups.write_lookup_copies(StoreRecords.read(spark, data_dir), layer)
    return lookups.find_related_reviews(layer, AUTHOR, min_rating=5.0)


# Documents


def app_store_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the whole store to documents and return the counts for each collection."""
    collections = documents.open_collections(Warehouse.scratch(spark))
    documents.migrate(StoreRecords.read(spark, data_dir), collections)
    return documents.count_documents(collections)


def app_store_documents_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the initial load, refresh it with the incremental batches, and return the diff."""
    records = StoreRecords.read(spark, data_dir)
    collections = documents.open_collections(Warehouse.scratch(spark))
    documents.migrate(records.first_load(), collections)
    before = documents.snapshot_embedded_apps(collections)
    documents.refresh(collections, records.later_deliveries())
    return documents.diff_snapshots(
        before, documents.snapshot_embedded_apps(collections)
    )


def app_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest record of each app as a document."""
    return _write_collections(spark, data_dir, "apps")["apps"].drop("record_no")


def category_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the categories and their apps subcollection, and return them joined."""
    collections = _write_collections(spark, data_dir, "categories", "category_apps")
    return documents.categories_with_apps(collections)


def review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every review with a generated id and its app embedded."""
    return _write_collections(spark, data_dir, "reviews")["reviews"]


def benefit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every key benefit with a generated id and its app embedded."""
    return _write_collections(spark, data_dir, "key_benefits")["key_benefits"]


def plan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest record of each pricing plan with its app embedded."""
    return _write_collections(spark, data_dir, "pricing_plans")["pricing_plans"].drop(
        "record_no"
    )


def feature_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every plan feature with a generated id and its app and plan embedded."""
    return _write_collections(spark, data_dir, "pricing_plan_features")[
        "pricing_plan_features"
    ]


# Reports


def most_reviewed_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten apps by ``reviews_count``."""
    return reports.most_reviewed(
        get_latest_records(StoreRecords.read(spark, data_dir)["apps"]), k=10
    )


def app_category_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the apps in each category."""
    records = StoreRecords.read(spark, data_dir)
    categories = get_latest_records(records["categories"])
    apps = get_latest_records(records["apps"])
    return reports.apps_by_category(categories, records["apps_categories"], apps)


def apps_with_stale_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return apps whose stored review count or one-decimal rating does not match their reviews."""
    records = StoreRecords.read(spark, data_dir)
    return reports.find_stale_review_stats(
        get_latest_records(records["apps"]), records["reviews"], rating_tolerance=0.05
    )


def app_changes_since_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the apps inserted or updated since the initial load, with the changed columns."""
    records = StoreRecords.read(spark, data_dir)
    return changed_rows(
        get_latest_records(records.first_load()["apps"]),
        get_latest_records(records["apps"]),
        "id",
    )


def well_rated_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the productivity apps rated 4 or higher with at least 50 reviews."""
    records = StoreRecords.read(spark, data_dir)
    productivity = get_latest_records(records["categories"]).filter(
        col("title") == "Productivity"
    )
    well_rated = get_latest_records(records["apps"]).filter(
        (col("reviews_count") >= 50) & (col("rating") >= 4.0)
    )
    return reports.apps_by_category(
        productivity, records["apps_categories"], well_rated
    )


def paid_plan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of every plan priced above 5."""
    records = StoreRecords.read(spark, data_dir)
    plans = get_latest_records(records["pricing_plans"])
    return reports.features_of_plans(
        records["pricing_plan_features"], plans, price_above=5
    )


def author_top_app_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews of 5-star apps written by ``AUTHOR``."""
    records = StoreRecords.read(spark, data_dir)
    apps = get_latest_records(records["apps"])
    return reports.reviews_by_author(records["reviews"], apps, AUTHOR, min_rating=5.0)


def categories_and_links_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of categories and category links."""
    records = StoreRecords.read(spark, data_dir)
    return reports.reconcile_categories(
        get_latest_records(records["categories"]), records["apps_categories"]
    )


def _load_tables(
    spark: SparkSession, files: StoreRecords, names: Iterable[str]
) -> Layer:
    layer = Warehouse.scratch(spark).layer("store")
    write_tables(files, layer, names)
    return layer


def _write_collections(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    current_tables = documents.get_current_tables(StoreRecords.read(spark, data_dir))
    collections = documents.open_collections(Warehouse.scratch(spark))
    return documents.write_collections(current_tables, collections, *names)
