"""Collections of named tables, the common input interface for all jobs."""

from collections.abc import Mapping, Sequence
from posixpath import join
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType


class Tables(Protocol):
    """A source of DataFrames by name, such as a dict, Parquet directory or warehouse layer."""

    def __getitem__(self, name: str) -> DataFrame: ...


class ParquetFolder:
    """A directory containing one ``<name>.parquet`` file or subdirectory per table.

    Tables are loaded lazily. Declaring a schema avoids a Spark job for schema inference.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schemas: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.schemas = schemas or {}

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in self.schemas:
            reader = reader.schema(self.schemas[name])
        return reader.parquet(join(self.folder, f"{name}.parquet"))


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema such as ``"id string, price double"``."""
    return StructType.fromDDL(schema).fieldNames()


def conform_to_schema(df: DataFrame, schema: str | StructType) -> DataFrame:
    """Reorder and cast columns by name to match ``schema``, filling missing columns with null.

    Raises ValueError for columns not in the schema, which would otherwise be silently dropped.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    input_columns = set(df.columns)
    if extra_columns := input_columns - set(schema.fieldNames()):
        raise ValueError(f"Columns not in the target schema: {sorted(extra_columns)}")
    return df.select(
        [
            (col(field.name) if field.name in input_columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema.toNullable()
        ]
    )


def summary_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame of job metrics from literals, without starting a Python worker."""
    fields = StructType.fromDDL(schema).fields

    def to_struct(row: tuple):
        pairs = zip(row, fields, strict=True)
        return struct(
            *(lit(value).cast(f.dataType).alias(f.name) for value, f in pairs)
        )

    return spark.range(1, numPartitions=1).select(inline(array(*map(to_struct, rows))))
