"""Sorted file layouts and global row numbers, without moving all rows to a single partition."""

import re
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from martwright.operators.unions import union_all
from martwright.sources.storage import materialize

# Spark output file names contain the task's partition id and a per-task file counter.
_PART_FILE = re.compile(r"part-([0-9]+)-.*[-.]c([0-9]+)\.")


def cluster_by(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort rows so that output files cover consecutive ranges of ``order``.

    Parquet min/max statistics then let a filter on the leading column skip nearly every file.
    End the sort order with a unique column so that a hot key can span multiple files.
    """
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def with_stored_position(df: DataFrame, output_column: str) -> DataFrame:
    """Add 1-based row numbers to a Parquet table that was written from :func:`cluster_by`.

    Each row number is the row's position in its file plus the row count of all preceding files.
    Only one count per file is collected, and the rows are not sorted or shuffled again.
    """
    file_name = col("_metadata.file_name").alias("_file")
    counts = dict(df.groupBy(file_name).count().collect())
    files = sorted(
        counts, key=lambda file: [int(n) for n in _PART_FILE.match(file).groups()]
    )
    starts = list(accumulate((counts[file] for file in files), initial=1))[:-1]
    offsets = df.sparkSession.createDataFrame(
        pa.table(
            {
                "_file": pa.array(files, pa.string()),
                "_start": pa.array(starts, pa.int64()),
            }
        )
    )
    return (
        df.select("*", file_name, col("_metadata.row_index").alias("_index"))
        .join(offsets, "_file")
        .select(*df.columns, (col("_start") + col("_index")).alias(output_column))
    )


def with_sort_position(
    df: DataFrame, order: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add consecutive 1-based row numbers by ``order``, which must be a total order."""
    return with_stored_position(
        materialize(cluster_by(df, order), "sorted"), output_column
    )


def with_file_position(scans: Sequence[DataFrame], output_column: str) -> DataFrame:
    """Union scans of distinct files and number rows from 1 by file path, then position in the file.

    Spark reads the largest files first, so task order does not reflect file order. Only one count
    per file split is collected, and the rows are not sorted.
    """
    split_key = col("_metadata.file_path"), col("_metadata.file_block_start")
    first_scan = scans[0]
    indexed = union_all(scan.select("*", *split_key) for scan in scans)
    indexed = indexed.select("*", monotonically_increasing_id())
    indexed = materialize(
        indexed.toDF(*first_scan.columns, "_file", "_byte", "_index"), "lines"
    )
    splits = (
        indexed.groupBy("_file", "_byte").agg(F.min("_index"), count("*")).toArrow()
    )
    splits = splits.sort_by([("_file", "ascending"), ("_byte", "ascending")])
    min_ids, counts = (column.to_numpy() for column in splits.columns[2:])
    offsets = splits.select([0, 1]).append_column(
        "_shift", [counts.cumsum() - counts + 1 - min_ids]
    )
    joined = indexed.join(
        first_scan.sparkSession.createDataFrame(offsets), ["_file", "_byte"]
    )
    return joined.select(
        (col("_index") + col("_shift")).alias(output_column), *first_scan.columns
    )


def build_range_filter(keys_df: DataFrame, max_ranges: int = 64) -> Column:
    """Build a Parquet pushdown predicate covering all non-null values of a one-column DataFrame.

    At most ``max_ranges`` ranges are used, so the predicate stays short for any number of values.
    With only a few values, each range covers a single value.
    """
    (column,) = keys_df.columns
    by_partition = (
        keys_df.dropna()
        .repartitionByRange(max_ranges, column)
        .groupBy(spark_partition_id())
    )
    bounds = by_partition.agg(F.min(column), F.max(column)).collect()
    return reduce(
        or_, (col(column).between(low, high) for _, low, high in bounds), lit(False)
    )
