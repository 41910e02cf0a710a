"""Sharded JSON Lines copies of job output, for inspection with standard text tools."""

from datetime import datetime, timezone
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.storage import (
    materialize,
    list_subfolders,
    choose_text_compression,
)
from martwright.sources.warehouse import Layer


def run_folder(parent: str) -> str:
    """Return a UTC-timestamped path under ``parent``, so runs sort chronologically."""
    return join(parent, datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%fZ"))


def latest_run_folder(spark: SparkSession, parent: str) -> str:
    """Return the most recent :func:`run_folder` that exists under ``parent``."""
    return join(parent, list_subfolders(spark, parent)[-1])


def write_text_shards(df: DataFrame, log_folder: str, name: str) -> None:
    """Write JSON Lines shards to ``log_folder/name``, including null fields.

    Shards of large tables are gzip-compressed.
    """
    codec = choose_text_compression(df)
    df.write.json(join(log_folder, name), compression=codec, ignoreNullFields=False)


def read_text_shards(
    spark: SparkSession, log_folder: str, name: str, schema: str
) -> DataFrame:
    """Read the output of :func:`write_text_shards`, failing on malformed records."""
    return spark.read.json(join(log_folder, name), schema, mode="FAILFAST")


def append_and_log(
    layer: Layer, name: str, df: DataFrame, log_folder: str
) -> DataFrame:
    """Append rows to a table, log them to ``log_folder/name`` and return the full table.

    The rows are materialized once for both sinks, so the sinks stay consistent even if keys are
    nondeterministic or an executor is lost between the two writes.
    """
    if name in layer:
        appended_df = materialize(df, name)
        table_df = layer.append(name, appended_df)
    else:
        appended_df = table_df = layer.replace(name, df)
    write_text_shards(appended_df, log_folder, name)
    return table_df
