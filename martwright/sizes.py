"""DataFrame size checks used to choose between broadcasting and shuffling."""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

_BYTE_SIZE = re.compile(r"(-?[0-9]+)([kmgtp]?)b?")
_BYTE_UNITS = ("", "k", "m", "g", "t", "p")

# Trust a size estimate if it stays within the broadcast threshold when multiplied by this factor.
_SIZE_SAFETY_FACTOR = 16
# Minimum in-memory size of a row (one ID), regardless of how well it compresses.
_ROW_BYTES = 8
# This many narrow rows use tens of megabytes in a sort or hash table.
_ROWS_PER_TASK = 500_000

_MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
# Session config is shared across threads, so overriding and restoring this key needs a lock.
_scan_partitions_lock = RLock()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the size estimate from ``rows.explain("cost")``. Runs no job and ignores filters."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    return estimated_bytes(rows) <= _broadcast_threshold(rows.sparkSession)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to broadcast, by estimated size and row count.

    The estimate is based on compressed file size, so millions of IDs can appear small even though
    their hash table takes hundreds of megabytes. Rows are therefore counted when the estimate is
    near the threshold.
    """
    size = estimated_bytes(rows)
    threshold = _broadcast_threshold(rows.sparkSession)
    if size > threshold:
        return False
    return (
        size * _SIZE_SAFETY_FACTOR <= threshold
        or rows.count() * _ROW_BYTES <= threshold
    )


def fits_single_task(rows: DataFrame) -> bool:
    """Return whether a narrow DataFrame fits in one task, regardless of the broadcast threshold."""
    return estimated_bytes(rows) <= _ROWS_PER_TASK or rows.count() <= _ROWS_PER_TASK


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before adaptive query execution (AQE) coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(*tables: DataFrame) -> int:
    """Count the rows of narrow tables and return a task count that bounds the rows per task.

    AQE sizes partitions by compressed bytes, so it can put millions of narrow rows in one task.
    """
    parallelism = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(
        parallelism, math.ceil(sum(df.count() for df in tables) / _ROWS_PER_TASK)
    )


@contextmanager
def bounded_scans(*tables: DataFrame) -> Iterator[None]:
    """Temporarily raise the minimum scan partition count based on row counts if any table is large.

    Spark splits files by compressed bytes, and a task that writes to more than 200 shuffle
    partitions buffers its entire split. A split cannot be smaller than a Parquet row group.
    """
    if all(map(is_small, tables)):
        yield
        return
    conf = tables[0].sparkSession.conf
    task_count = estimate_task_count(*tables)
    with _scan_partitions_lock:
        previous_value = conf.get(_MIN_SCAN_PARTITIONS_KEY, None)
        conf.set(_MIN_SCAN_PARTITIONS_KEY, max(task_count, int(previous_value or 0)))
        try:
            yield
        finally:
            if previous_value is None:
                conf.unset(_MIN_SCAN_PARTITIONS_KEY)
            else:
                conf.set(_MIN_SCAN_PARTITIONS_KEY, previous_value)


def _broadcast_threshold(spark: SparkSession) -> int:
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = _BYTE_SIZE.fullmatch(threshold.strip().lower()).groups()
    return int(amount) * 1024 ** _BYTE_UNITS.index(unit)
