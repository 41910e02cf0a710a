"""Product job entry points. Each reads ``food_products.parquet`` from ``data_dir``.

Text filters are exact matches on the whole field and are pushed down to the Parquet scan.
"""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, col, count, count_if, isnull

from martwright.operators.dimensions import explode_list, canonical_spellings
from martwright.operators.sorting import with_sort_position
from martwright.plans.products.collection import TABLE, read_products, remove_products
from martwright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def products_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the products, delete those created by the trial account, and return the rest."""
    layer = Warehouse.scratch(spark).layer("food")
    products = layer.create(TABLE, read_products(spark, data_dir))
    deleted_count = remove_products(
        layer, products.filter(col("creator") == "trial-account")
    )
    logger.info("Products removed: %d", deleted_count)
    return layer[TABLE].select(
        "product_id", "code", "product_name", "creator", "brands"
    )


def product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all products and those with plastic-only packaging."""
    return read_products(spark, data_dir).agg(
        count("*").alias("product_count"),
        count_if(col("packaging") == "Plastic").alias("plastic_count"),
    )


def products_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that exactly match the category path for chewy candies."""
    in_category = (
        col("categories") == "Snacks, Sweet snacks, Confectioneries, Candies, Chews"
    )
    return (
        read_products(spark, data_dir)
        .filter(in_category)
        .select("product_id", "product_name")
    )


def products_modified_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products last modified on or after 5 October 2020 (UTC)."""
    cutoff = int(datetime(2020, 10, 5, tzinfo=timezone.utc).timestamp())
    modified_products = read_products(spark, data_dir).filter(
        col("last_modified_t") >= cutoff
    )
    return modified_products.select("product_id", "code", "product_name")


def products_by_place_and_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products made in Austin and sold by Halvrek Foods."""
    return (
        read_products(spark, data_dir)
        .filter(col("manufacturing_places") == "Austin, TX")
        .filter(col("stores") == "Halvrek Foods")
        .select("product_id", "code", "creator", "product_name", "brands")
    )


def brand_products_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Tuvrel Farms products with a non-null name, sorted by name and numbered from 1."""
    brand_products = (
        read_products(spark, data_dir)
        .filter((col("brands") == "Tuvrel Farms") & col("product_name").isNotNull())
        .select("product_id", "creator", "product_name", "brands")
    )
    numbered = with_sort_position(
        brand_products, ["product_name", "product_id"], "sort_position"
    )
    return numbered.orderBy("sort_position")


def first_products_of_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five products by name (nulls first) across five candy brand spellings."""
    return (
        read_products(spark, data_dir)
        .filter(col("brands").isin("z&z's", "vorzik", "Vorzik", "olmeo", "glimchew"))
        .select("product_id", "product_name", "brands")
        .orderBy(asc_nulls_first("product_name"), "product_id")
        .limit(5)
    )


def products_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a null code, name or brand."""
    return (
        read_products(spark, data_dir)
        .filter(isnull("code") | isnull("product_name") | isnull("brands"))
        .select("product_id", "code", "product_name", "brands", "creator")
    )


def brand_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every spelling variant of each brand, for use in exact-match filters."""
    products = read_products(spark, data_dir)
    product_brands = explode_list(products, "brands", "brand", "product_id", clean=True)
    return canonical_spellings(product_brands, "brand").toDF(
        "spelling", "brand", "product_count"
    )
