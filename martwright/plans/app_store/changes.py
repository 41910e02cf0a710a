"""Multi-table inserts, updates and deletes for the app store tables.

There is no transaction across tables. Instead, an interrupted insert or delete is completed by
retrying the same call. A record is identified by its ``record_no`` and app id.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from martwright.concurrency import run_for_each
from martwright.operators.changes import delete_with_children, insert_rows, update_rows
from martwright.operators.joins import skew_aware_join, prefilter_lookup
from martwright.operators.ranking import latest_per_key
from martwright.operators.unions import union_labelled
from martwright.plans.app_store.tables import APP_ID_COLUMNS, APP_CHILD_FKS
from martwright.sources.storage import materialize
from martwright.sources.tables import Tables
from martwright.sources.warehouse import Layer

IS_PAID = "price > 0"


@dataclass(frozen=True)
class InsertResult:
    """The ``(app_id, accepted)`` validation results and the inserted row count per table."""

    verdicts: DataFrame
    inserted: dict[str, int]


def validate_new_apps(existing: Tables, incoming: Tables) -> DataFrame:
    """Return whether each incoming ``app_id`` is ``accepted``, together with its child rows.

    An app must have exactly one app record and an unused id. Its links may reference only existing
    categories, and each of its plan ids must be unique across existing and incoming plans.
    """

    def get_existing_ids(table: str) -> DataFrame:
        return prefilter_lookup(
            existing[table].select("id"), incoming[table].select("id")
        )

    links = (
        incoming["apps_categories"]
        .select("app_id", "category_id")
        .dropna(subset="category_id")
    )
    categories = (
        existing["categories"].select(col("id").alias("category_id")).distinct()
    )
    orphan_links = skew_aware_join(links, categories, "category_id", "left_anti")
    plans = incoming["pricing_plans"].select("app_id", "id")
    plan_ids = get_existing_ids("pricing_plans").union(plans.select("id"))
    unique_plan_ids = plan_ids.groupBy("id").count().filter("count = 1").select("id")

    app_ids = {
        name: incoming[name].select(column) for name, column in APP_ID_COLUMNS.items()
    }
    violations = {
        "id taken": app_ids["apps"]
        .distinct()
        .join(get_existing_ids("apps").distinct(), "id"),
        "unknown category": orphan_links.select("app_id"),
        "bad plan id": skew_aware_join(
            plans, unique_plan_ids, "id", "left_anti"
        ).select("app_id"),
    }
    findings = {
        label: df.toDF("app_id") for label, df in {**app_ids, **violations}.items()
    }
    finding = col("finding")
    accepted = (count_if(finding == "apps") == 1) & ~bool_or(finding.isin(*violations))
    return (
        union_labelled(findings, "finding")
        .filter(col("app_id").isNotNull())
        .groupBy("app_id")
        .agg(accepted.alias("accepted"))
    )


def add_apps(layer: Layer, incoming: Tables) -> InsertResult:
    """Insert the valid incoming apps and their child rows, validating all before the first write.

    Child rows are inserted first, so readers never see an incomplete app. Incoming records that
    are already stored are neither treated as conflicts nor inserted again.
    """
    existing = {"categories": layer["categories"]}
    pending = {}
    for table, column in APP_ID_COLUMNS.items():
        existing[table] = _exclude_known_rows(layer[table], incoming[table], column)
        pending[table] = _exclude_known_rows(incoming[table], layer[table], column)
    validation_results = materialize(validate_new_apps(existing, incoming), "verdicts")
    accepted_ids = validation_results.filter("accepted").select("app_id")

    def insert_accepted(table: str) -> int:
        column = APP_ID_COLUMNS[table]
        valid_df = skew_aware_join(
            pending[table], accepted_ids.toDF(column), column, "left_semi"
        )
        return insert_rows(layer, table, valid_df)

    child_counts = run_for_each(
        layer.spark, [fk.child for fk in APP_CHILD_FKS], insert_accepted
    )
    return InsertResult(
        validation_results, {"apps": insert_accepted("apps"), **child_counts}
    )


def with_part_counts(apps: DataFrame, tables: Tables) -> DataFrame:
    """Add counts of the ``links``, ``benefits``, ``plans`` and ``features`` of each ``app_id``."""
    child_tables = {
        "links": tables["apps_categories"],
        "benefits": tables["key_benefits"],
        "plans": tables["pricing_plans"],
        "features": tables["pricing_plan_features"],
    }
    counts = (
        union_labelled(
            {name: df.select("app_id") for name, df in child_tables.items()}, "part"
        )
        .groupBy("app_id")
        .agg(*(count_if(col("part") == name).alias(name) for name in child_tables))
    )
    return apps.join(counts, "app_id", "left").fillna(0, list(child_tables))


def scale_paid_prices(layer: Layer, factor: float) -> int:
    """Multiply the price of every paid plan by ``factor`` and return the updated row count."""
    return update_rows(
        layer, "pricing_plans", expr(IS_PAID), {"price": col("price") * factor}
    )


def delete_apps(layer: Layer, ids: DataFrame) -> dict[str, int]:
    """Delete apps by ``id``, cascading to child rows; return the deleted row count per table."""
    return delete_with_children(layer, "apps", ids.select("id"), APP_CHILD_FKS)


def append_reviews(
    layer: Layer, reviews: DataFrame, apps: DataFrame | None = None
) -> DataFrame:
    """Append reviews, upsert any incoming apps, and recompute stats for the newly reviewed apps.

    Reviews that are already stored are not appended again. Returns the updated apps table with a
    ``refreshed`` flag for each app.
    """
    reviewed_ids = reviews.select(col("app_id").alias("id")).distinct()
    stats_agg = struct(avg("stars").alias("rating"), count("*").alias("reviews_count"))
    review_stats = (
        layer.append(
            "reviews", _exclude_known_rows(reviews, layer["reviews"], "app_id")
        )
        .groupBy(col("app_id").alias("id"))
        .agg(stats_agg.alias("fresh"))
        .join(reviewed_ids, "id", "left_semi")
    )
    new_stats = col("fresh")
    updates = {
        name: when(new_stats.isNotNull(), new_stats[name]).otherwise(col(name))
        for name in ("rating", "reviews_count")
    }
    app_records = layer["apps"] if apps is None else layer["apps"].unionByName(apps)
    merged = latest_per_key(app_records, "id", "record_no")
    updated = (
        merged.join(review_stats, "id", "left")
        .withColumns(updates)
        .select(merged.columns)
    )
    flags = reviewed_ids.withColumn("refreshed", lit(True))
    return (
        layer.replace("apps", updated)
        .join(flags, "id", "left")
        .fillna({"refreshed": False})
    )


def _exclude_known_rows(
    df: DataFrame, known_df: DataFrame, app_id_column: str
) -> DataFrame:
    # A struct join key makes the comparison null-safe, so null app ids match.
    join_key = struct("record_no", app_id_column).alias("_line")
    known_df = prefilter_lookup(known_df, df.select("record_no")).select(join_key)
    return df.select("*", join_key).join(known_df, "_line", "left_anti").drop("_line")
