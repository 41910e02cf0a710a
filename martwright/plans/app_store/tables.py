"""Schemas, foreign keys and loaders for the seven app store tables."""

from collections.abc import Iterable
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright.concurrency import run_for_each
from martwright.operators.integrity import ForeignKey
from martwright.operators.ranking import latest_per_key
from martwright.sources.delimited import (
    CSV,
    Dialect,
    read_with_schema,
    read_with_line_numbers,
)
from martwright.sources.storage import measured
from martwright.sources.tables import ParquetFolder, Tables, column_names
from martwright.sources.warehouse import Layer

# The schema of each source file, with columns in file order.
SCHEMAS = {
    "apps": """id string, url string, title string, developer string, developer_link string,
        icon string, rating double, reviews_count bigint""",
    "categories": "id string, title string",
    "apps_categories": "app_id string, category_id string",
    "key_benefits": "app_id string, title string, description string",
    "pricing_plans": "id string, app_id string, title string, price double",
    "pricing_plan_features": "pricing_plan_id string, app_id string, feature string",
    "reviews": "app_id string, author string, stars bigint, posted_at date",
}

# Combined schema for all source files. A higher record_no is newer; batch 0 is the initial load.
RECORD_SCHEMA = """record_no bigint, file_name string, batch_no bigint, id string, app_id string,
    category_id string, pricing_plan_id string, url string, title string, developer string,
    developer_link string, icon string, rating double, reviews_count bigint, description string,
    price double, feature string, author string, stars bigint, posted_at date"""

LINK_APP_FK = ForeignKey("fk_apps", "apps_categories", "app_id", "apps", "id")
LINK_CATEGORY_FK = ForeignKey(
    "fk_categories", "apps_categories", "category_id", "categories", "id"
)
BENEFIT_APP_FK = ForeignKey("fk_app_benefits", "key_benefits", "app_id", "apps", "id")
PLAN_APP_FK = ForeignKey("fk_app_pricing", "pricing_plans", "app_id", "apps", "id")
FEATURE_APP_FK = ForeignKey(
    "fk_app_features", "pricing_plan_features", "app_id", "apps", "id"
)
REVIEW_APP_FK = ForeignKey("fk_app_reviews", "reviews", "app_id", "apps", "id")

# The foreign key constraints that the store is expected to satisfy.
CONSTRAINTS = (
    LINK_APP_FK,
    LINK_CATEGORY_FK,
    BENEFIT_APP_FK,
    PLAN_APP_FK,
    REVIEW_APP_FK,
)

# Child rows are inserted and deleted with their app. Reviews are not, as they belong to authors.
APP_CHILD_FKS = (LINK_APP_FK, BENEFIT_APP_FK, PLAN_APP_FK, FEATURE_APP_FK)

# The app id column of the apps table and of each child table.
APP_ID_COLUMNS = {"apps": "id", **{fk.child: fk.column for fk in APP_CHILD_FKS}}


class StoreRecords:
    """The combined records table. Index by file name for that file's columns and ``record_no``."""

    def __init__(self, records: DataFrame):
        self.records = records

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "StoreRecords":
        """Read the records from ``store_records.parquet``."""
        return cls(
            ParquetFolder(spark, folder, {"store_records": RECORD_SCHEMA})[
                "store_records"
            ]
        )

    def __getitem__(self, name: str) -> DataFrame:
        df = self.records.filter(col("file_name") == name)
        return df.select("record_no", *column_names(SCHEMAS[name]))

    def first_load(self) -> "StoreRecords":
        """Return the records of the initial load (batch 0)."""
        return StoreRecords(self.records.filter(col("batch_no") == 0))

    def later_deliveries(self) -> "StoreRecords":
        """Return the incremental batches, materialized so that repeated reads are cheap."""
        return StoreRecords(
            measured(self.records.filter(col("batch_no") != 0), "deliveries")
        )


def get_latest_records(df: DataFrame) -> DataFrame:
    """Deduplicate apps, categories or plans by id, taking every field from the latest record."""
    return latest_per_key(df, "id", "record_no").drop("record_no")


def bulk_load(
    folder: str, layer: Layer, numbered: bool = False, dialect: Dialect = CSV
) -> dict[str, DataFrame]:
    """Append each ``<table>.csv`` in a folder to its typed table, mapping columns by position.

    With ``numbered``, rows get the ``record_no`` that the other jobs use to order records by age.
    It increases within each file, across files in name order, and from one load to the next.
    """

    def load_table(name: str) -> DataFrame:
        read_args = layer.spark, join(folder, f"{name}.csv"), dialect, SCHEMAS[name]
        if not numbered:
            return layer.append(name, read_with_schema(*read_args))
        max_record_no = (
            layer[name].agg(F.max("record_no")).first()[0] if name in layer else None
        )
        record_no = (col("line_no") + (max_record_no or 0)).alias("record_no")
        return layer.append(
            name,
            read_with_line_numbers(*read_args).select(record_no, "*").drop("line_no"),
        )

    return run_for_each(layer.spark, SCHEMAS, load_table)


def write_tables(source: Tables, layer: Layer, names: Iterable[str] = SCHEMAS) -> None:
    """Write each named source as a separate table, overwriting any existing one."""
    layer.replace_all({name: source[name] for name in names})
