"""Retail job entry points. Each reads from a folder containing the seven Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit

from martwright.operators.integrity import ForeignKey, check_constraints
from martwright.operators.joins import skew_aware_join, join_optional_children
from martwright.operators.pairs import first_pairs_within_groups
from martwright.operators.profiling import count_rows
from martwright.sources.tables import ParquetFolder

# Only the columns these jobs use. The source tables may have more.
SCHEMAS = {
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_nationkey int",
    "part": "p_partkey bigint",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string",
    "lineitem": "l_orderkey bigint, l_linenumber int, l_partkey bigint, l_suppkey bigint",
}

FOREIGN_KEYS = (
    ForeignKey("nation_region", "nation", "n_regionkey", "region", "r_regionkey"),
    ForeignKey("customer_nation", "customer", "c_nationkey", "nation", "n_nationkey"),
    ForeignKey("supplier_nation", "supplier", "s_nationkey", "nation", "n_nationkey"),
    ForeignKey("order_customer", "orders", "o_custkey", "customer", "c_custkey"),
    ForeignKey("line_order", "lineitem", "l_orderkey", "orders", "o_orderkey"),
    ForeignKey("line_part", "lineitem", "l_partkey", "part", "p_partkey"),
    ForeignKey("line_supplier", "lineitem", "l_suppkey", "supplier", "s_suppkey"),
)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count, using Parquet footers without reading column data."""
    tables = ParquetFolder(spark, data_dir, SCHEMAS)
    return count_rows({name: tables[name] for name in SCHEMAS})


def retail_foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each of the seven foreign key constraints against the loaded tables."""
    return check_constraints(ParquetFolder(spark, data_dir, SCHEMAS), FOREIGN_KEYS)


def first_customers_of_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten customers by name in the AMERICA region, with their nation."""
    tables = ParquetFolder(spark, data_dir, SCHEMAS)
    regions = tables["region"].filter(col("r_name") == "AMERICA")
    in_region = col("n_regionkey") == col("r_regionkey")
    nations = tables["nation"].join(regions, in_region, "left_semi")
    nation_lookup = nations.select(col("n_nationkey").alias("c_nationkey"), "n_name")
    return (
        skew_aware_join(tables["customer"], nation_lookup, "c_nationkey")
        .select("c_custkey", "c_name", "n_name")
        .orderBy(asc_nulls_last("c_name"), "c_custkey")
        .limit(10)
    )


def open_orders_with_optional_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join open orders to line items, with ``has_line`` false for unmatched orders."""
    tables = ParquetFolder(spark, data_dir, SCHEMAS)
    orders = (
        tables["orders"]
        .filter(col("o_orderstatus") == "O")
        .select("o_orderkey", "o_custkey")
    )
    line_items = tables["lineitem"].withColumnRenamed("l_orderkey", "o_orderkey")
    line_items = line_items.withColumn("has_line", lit(True))
    return join_optional_children(orders, line_items, "o_orderkey").fillna(
        {"has_line": False}
    )


def same_nation_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten ordered pairs of customers from the same nation.

    Pairs are sorted by ``first_custkey`` descending, then ``second_custkey`` ascending.
    """
    customers = ParquetFolder(spark, data_dir, SCHEMAS)["customer"]
    return first_pairs_within_groups(
        customers, group="c_nationkey", key="c_custkey", k=10
    ).select(
        col("c_custkey").alias("first_custkey"),
        col("partner").alias("second_custkey"),
        col("c_mktsegment").alias("first_segment"),
        col("c_nationkey").alias("nationkey"),
    )
