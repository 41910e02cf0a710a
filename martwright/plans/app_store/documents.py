"""The app store as collections of denormalized JSON documents, each readable without a join.

A category's apps are stored in the subcollection ``category_apps``: one document per nested app,
keyed by category id and app id. An array inside the category would have to fit in one task.

The collections hold all the state a refresh needs: each document has its source ``record_no``, and
``category_links`` keeps every link, including those whose category or app has not arrived yet.

Documents repeat their field names and embedded app, so large datasets are written gzipped.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from martwright.concurrency import run_for_each
from martwright.functions.keys import random_key
from martwright.operators.joins import join_optional_children, prefilter_lookup
from martwright.operators.nesting import embed_parent, build_subcollection
from martwright.operators.ranking import latest_per_key
from martwright.operators.unions import union_all, union_labelled
from martwright.plans.app_store import tables
from martwright.sources.storage import materialize, choose_text_compression
from martwright.sources.tables import Tables, conform_to_schema
from martwright.sources.warehouse import Layer, Warehouse

LAYER = "documents"

_APP = f"app struct<{tables.SCHEMAS['apps']}>"
_PLAN = f"pricing_plan struct<{tables.SCHEMAS['pricing_plans']}>"
_LINE = "record_no bigint, doc_id string"

SCHEMAS = {
    "apps": f"record_no bigint, {tables.SCHEMAS['apps']}",
    "categories": f"record_no bigint, {tables.SCHEMAS['categories']}",
    "category_links": tables.SCHEMAS["apps_categories"],
    "category_apps": f"category_id string, app_id string, {_APP}",
    "pricing_plans": f"record_no bigint, {tables.SCHEMAS['pricing_plans']}, {_APP}",
    "reviews": f"{_LINE}, {tables.SCHEMAS['reviews']}, {_APP}",
    "key_benefits": f"{_LINE}, {tables.SCHEMAS['key_benefits']}, {_APP}",
    "pricing_plan_features": f"{_LINE}, {tables.SCHEMAS['pricing_plan_features']}, {_APP}, {_PLAN}",
}

# Tables with their own id column, where a later record supersedes an earlier one.
_KEYED_TABLES = ("apps", "categories", "pricing_plans")
# Tables where every record becomes a document with a random id.
_DETAIL_TABLES = ("reviews", "key_benefits", "pricing_plan_features")


def open_collections(warehouse: Warehouse) -> Layer:
    """Return the warehouse layer that holds the collections."""
    return warehouse.layer(LAYER, file_format="json", schemas=SCHEMAS)


def get_current_tables(source: Tables) -> dict[str, DataFrame]:
    """Return the seven source tables with superseded records removed."""
    latest = {
        name: latest_per_key(source[name], "id", "record_no") for name in _KEYED_TABLES
    }
    return {name: source[name] for name in tables.SCHEMAS} | latest


def build_collection(name: str, source: Tables) -> DataFrame:
    """Build one collection from :func:`get_current_tables`, preserving any existing ``doc_id``."""
    if name in ("apps", "categories"):
        return source[name]
    links = source["apps_categories"]
    apps = source["apps"].drop("record_no")
    if name == "category_links":
        return links.drop("record_no").dropna().distinct()
    if name == "category_apps":
        return build_subcollection(
            links, source["categories"], "category_id", apps, "app_id", field="app"
        )
    documents = embed_parent(source[name], "app_id", apps, "id", "app")
    if name == "pricing_plans":
        return documents
    if name == "pricing_plan_features":
        plans = source["pricing_plans"].drop("record_no")
        documents = embed_parent(
            documents, "pricing_plan_id", plans, "id", "pricing_plan", source[name]
        )
    documents = conform_to_schema(documents, SCHEMAS[name])
    return documents.withColumn("doc_id", coalesce("doc_id", random_key()))


def write_collections(
    source: Tables, collections: Layer, *names: str
) -> dict[str, DataFrame]:
    """Write the named collections from :func:`get_current_tables` and return them as stored."""
    codec = choose_text_compression(*(source[name] for name in tables.SCHEMAS))
    return run_for_each(
        collections.spark,
        names,
        lambda name: collections.replace(
            name, build_collection(name, source), None, codec
        ),
    )


def migrate(source: Tables, collections: Layer) -> None:
    """Write all collections, materializing the current apps once as most collections embed them."""
    current = get_current_tables(source)
    current["apps"] = materialize(current["apps"], "apps")
    write_collections(current, collections, *SCHEMAS)


def refresh(collections: Layer, incoming: Tables) -> None:
    """Merge incoming records so the collections match a full migration, preserving document ids.

    Incoming records are upserted, and every embedded app and plan is rebuilt. Records that are
    already stored are skipped, so retrying the call completes an interrupted refresh.
    """
    links = incoming["apps_categories"].drop("record_no")
    merged = {"apps_categories": collections["category_links"].unionByName(links)}
    for name in (*_KEYED_TABLES, *_DETAIL_TABLES):
        stored = collections[name].drop("app", "pricing_plan")
        known_keys = prefilter_lookup(
            stored.select("record_no"), incoming[name].select("record_no")
        )
        new_records = incoming[name].join(known_keys, "record_no", "left_anti")
        merged[name] = stored.unionByName(new_records, allowMissingColumns=True)
    migrate(merged, collections)


def snapshot_embedded_apps(collections: Tables) -> DataFrame:
    """Snapshot the document id and embedded app of every plan, review, benefit and feature."""
    plans = collections["pricing_plans"].withColumnRenamed("id", "doc_id")
    documents = {"pricing_plans": plans} | {
        name: collections[name] for name in _DETAIL_TABLES
    }
    output_columns = ["record_no", "doc_id", "app_id", "app"]
    snapshots = {name: df.select(output_columns) for name, df in documents.items()}
    return union_labelled(snapshots, "collection_name")


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two :func:`snapshot_embedded_apps` results.

    Returns the rows of ``after``, each labelled ``delivered``, ``refreshed`` or ``kept``.
    """
    baseline = before.selectExpr(
        "record_no", "doc_id AS first_doc_id", "app AS first_app"
    )
    kind = (
        when(isnull("first_doc_id"), "delivered")
        .when(col("app").eqNullSafe(col("first_app")), "kept")
        .otherwise("refreshed")
    )
    output_columns = [
        "record_no",
        "collection_name",
        "doc_id",
        "first_doc_id",
        "app_id",
        "app",
    ]
    return after.join(baseline, "record_no", "left").select(
        *output_columns, kind.alias("change_kind")
    )


def count_documents(collections: Tables) -> DataFrame:
    """Count documents, nested apps and nested plans per ``collection_name``.

    Documents in the ``category_apps`` subcollection count as nested apps of ``categories``.
    """

    def count_collection(name: str) -> DataFrame:
        documents = collections[name]
        is_subcollection = name == "category_apps"

        def count_non_null(field: str):
            return count(field if field in documents.columns else lit(None))

        return documents.agg(
            lit("categories" if is_subcollection else name).alias("collection_name"),
            count_if(lit(not is_subcollection)).alias("document_count"),
            count_non_null("app").alias("nested_apps"),
            count_non_null("pricing_plan").alias("nested_plans"),
        )

    counts = union_all(
        count_collection(name) for name in SCHEMAS if name != "category_links"
    )
    return counts.groupBy("collection_name").sum().toDF(*counts.columns)


def categories_with_apps(collections: Tables) -> DataFrame:
    """Join each category to its apps and app count. An empty category yields a single row."""
    category_apps = collections["category_apps"]
    app_counts = category_apps.groupBy("category_id").agg(count("*").alias("app_count"))
    categories = (
        collections["categories"]
        .drop("record_no")
        .toDF("category_id", "category_title")
    )
    category_counts = categories.join(app_counts, "category_id", "left").fillna(
        {"app_count": 0}
    )
    return join_optional_children(category_counts, category_apps, "category_id").select(
        "category_id", "category_title", "app_id", "app", "app_count"
    )
