"""Helpers for streaming Parquet files from a directory and merging each micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def read_parquet_stream(
    spark: SparkSession,
    source_path: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from ``source_path`` with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_path)


def start_merge_stream(
    stream: DataFrame,
    merge: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``merge(batch_df, batch_id)`` for each micro-batch, resuming from ``checkpoint``.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until it is stopped. Without
    one, it processes all available data and terminates, which suits a scheduled job.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).start()
