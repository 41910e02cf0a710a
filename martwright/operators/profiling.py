"""Metrics for validating a load: row counts, column profiles and key cardinality estimates."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    length,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StringType, StructField

from martwright.functions.keys import key_fingerprint
from martwright.functions.text import MISSING
from martwright.operators.unions import union_labelled

# Builds the aggregate expression for one column metric.
Measure = Callable[[StructField], Column]

# 2**15 HyperLogLog registers give a standard error of 0.6 percent in at most 32 KiB.
SKETCH_PRECISION = 15


def null_count(field: StructField) -> Column:
    """Count null values."""
    return count_if(isnull(field.name))


def missing_count(field: StructField) -> Column:
    """Count values equal to the ``MISSING`` sentinel."""
    return count_if(col(field.name).cast("string") == MISSING)


def distinct_count(field: StructField) -> Column:
    """Return the exact count of distinct non-null values."""
    return count_distinct(field.name)


def printed_length(field: StructField) -> Column:
    """Return the total length in code points of all values cast to strings."""
    return zeroifnull(F.sum(length(col(field.name).cast("string"))))


def text_length(field: StructField) -> Column:
    """Return the total length in code points of a string column, or null for other types."""
    is_string = isinstance(field.dataType, StringType)
    return printed_length(field) if is_string else lit(None).cast("bigint")


def value_sum(field: StructField) -> Column:
    """Return the sum of a numeric column, or null for other types."""
    is_numeric = isinstance(field.dataType, NumericType)
    return (
        F.sum(col(field.name).cast("double"))
        if is_numeric
        else lit(None).cast("double")
    )


def row_count(field: StructField) -> Column:
    """Count the rows in the column's table."""
    return count("*")


def data_type(field: StructField) -> Column:
    """Return the column's SQL type name."""
    return lit(field.dataType.simpleString())


def profile_columns(tables: Mapping[str, DataFrame], **measures: Measure) -> DataFrame:
    """Compute the measures per ``table_name`` and ``column_name``, scanning each table once."""

    def profile_column(field: StructField) -> Column:
        metrics = (measure(field).alias(name) for name, measure in measures.items())
        return struct(lit(field.name).alias("column_name"), *metrics)

    def profile_table(rows: DataFrame) -> DataFrame:
        columns = array(*map(profile_column, rows.schema)).alias("columns")
        return rows.agg(columns).select(inline("columns"))

    return union_labelled(
        {name: profile_table(rows) for name, rows in tables.items()}, "table_name"
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` per ``table_name``, including empty tables."""
    counts = {
        name: rows.agg(count("*").alias("row_count")) for name, rows in tables.items()
    }
    return union_labelled(counts, "table_name")


def key_sketch(key: Sequence[str]) -> Column:
    """Build a HyperLogLog sketch aggregate over a key, including values that contain nulls."""
    return hll_sketch_agg(key_fingerprint(key), SKETCH_PRECISION)


def estimate_keys(rows: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return the exact ``row_count`` and the ``approx_distinct`` count per ``key_name``.

    All keys are estimated in one scan, and only the per-task sketches are shuffled.
    """
    estimates = [
        struct(
            lit(name).alias("key_name"),
            count("*").alias("row_count"),
            hll_sketch_estimate(key_sketch(key)).alias("approx_distinct"),
        )
        for name, key in keys.items()
    ]
    return rows.agg(array(*estimates).alias("estimates")).select(inline("estimates"))
