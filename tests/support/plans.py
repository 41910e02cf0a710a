"""Helpers for inspecting Spark physical plans and execution metrics."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import spark_partition_id

# Disallowed operators, each mapped to the regex that detects it in a physical plan.
UNSCALABLE_OPERATORS = {
    "a cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "row-at-a-time Python": r"BatchEvalPython",
    "a sort or window in one task": r"Sort \[.*\n.*Exchange SinglePartition",
    "a merge into one task": r"Coalesce 1\b|Exchange SinglePartition, REPARTITION",
}

_captured_writes: ContextVar[list[DataFrame]] = ContextVar("written")


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once ``df`` is collected, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def find_unscalable_operators(df: DataFrame) -> list[str]:
    """Return the ``UNSCALABLE_OPERATORS`` found in the DataFrame's physical plan."""
    plan = physical_plan(df)
    return [
        name
        for name, pattern in UNSCALABLE_OPERATORS.items()
        if re.search(pattern, plan)
    ]


@contextmanager
def recording_writes() -> Iterator[None]:
    """Patch ``DataFrameWriter`` so :func:`run_and_capture_writes` can record written DataFrames."""
    original_init = DataFrameWriter.__init__

    def capture_write(writer: DataFrameWriter, df: DataFrame) -> None:
        _captured_writes.get([]).append(df)
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", capture_write):
        yield


def run_and_capture_writes(
    job: Callable[[], DataFrame],
) -> tuple[DataFrame, list[DataFrame]]:
    """Run a job and return its result along with the DataFrames it wrote."""
    _captured_writes.set([])
    return job(), _captured_writes.get()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    counts = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


def rows_scanned(df: DataFrame) -> int:
    """Return the number of rows output by the file scans when ``df`` was collected."""

    def count_scan_rows(node) -> int:
        if node.nodeName().startswith("Scan"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_scan_rows(node.plan())
        return sum(
            count_scan_rows(node.children().apply(n))
            for n in range(node.children().size())
        )

    return count_scan_rows(df._jdf.queryExecution().executedPlan())
