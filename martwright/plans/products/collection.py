"""Read product documents and find, insert or delete them by ID. Missing fields are null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from martwright.operators.changes import delete_keys, insert_rows
from martwright.operators.integrity import IntegrityError
from martwright.sources.storage import materialize
from martwright.sources.tables import ParquetFolder, conform_to_schema
from martwright.sources.warehouse import Layer

TABLE = "products"
ID = "product_id"
SCHEMA = """product_id string, code string, product_name string, categories string,
    packaging string, manufacturing_places string, stores string, creator string, brands string,
    last_modified_t bigint"""


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    """Read product documents from ``food_products.parquet``."""
    return ParquetFolder(spark, folder, {"food_products": SCHEMA})["food_products"]


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read products from JSON Lines keyed by ``_id``, such as a document store export.

    Fields outside the schema are ignored, and numbers in string fields are read as strings.
    """
    export_schema = SCHEMA.replace(ID, "_id")
    return spark.read.json(path, export_schema, mode="FAILFAST").withColumnRenamed(
        "_id", ID
    )


def find_by_id(products: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the products whose ``product_id`` appears in ``ids``, which may be any size."""
    return products.join(ids.select(ID).distinct(), ID, "left_semi")


def insert_products(layer: Layer, documents: DataFrame) -> int:
    """Append documents, verify that each is stored once, and return the number inserted.

    Documents may omit fields, and the table is created if it does not exist. If any ID is null,
    duplicated or already stored, ``IntegrityError`` is raised and no documents are written.
    """
    if TABLE not in layer:
        layer.create(TABLE, conform_to_schema(documents.limit(0), SCHEMA))
    invalid_ids = documents.groupBy(ID).count().filter(isnull(ID) | (col("count") > 1))
    existing_products = find_by_id(layer[TABLE], documents)
    if violations := invalid_ids.select(ID).union(existing_products.select(ID)).take(1):
        raise IntegrityError(
            f"Product id {violations[0][ID]!r} is absent, repeated or already stored"
        )

    inserted_count = insert_rows(layer, TABLE, documents)
    found_count = find_by_id(layer[TABLE], documents).count()
    if found_count != inserted_count:
        raise IntegrityError(
            f"Inserted {inserted_count} products but found {found_count} under their ids"
        )
    return inserted_count


def remove_products(layer: Layer, ids: DataFrame) -> int:
    """Delete documents by ID, verify the deletion, and return the number deleted.

    The table is not rewritten if no IDs match.
    """
    matched_ids = materialize(
        find_by_id(layer[TABLE], ids).select(ID), "removed-products"
    )
    if matched_ids.isEmpty():
        return 0
    deleted_count = delete_keys(layer, TABLE, matched_ids)
    if not find_by_id(layer[TABLE], matched_ids).isEmpty():
        raise IntegrityError("Removed products are still in the collection")
    return deleted_count
