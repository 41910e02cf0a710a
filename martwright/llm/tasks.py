"""Helpers for running this package's NumPy code in Spark tasks on size-limited chunks of text."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from martwright.llm.arrays import slice_by_size

MEGABYTE = 2**20

Kept = TypeVar("Kept")

_worker_cache: dict[tuple[Callable, str], Any] = {}


def get_or_build_cached(build: Callable[[str], Kept], definition: str) -> Kept:
    """Return ``build(definition)``, cached per process. A cache miss evicts the previous entry."""
    cached = _worker_cache.get((build, definition))
    if cached is None:
        release_worker_memory()
        cached = _worker_cache[build, definition] = build(definition)
    return cached


def release_worker_memory() -> None:
    """Clear this process's cache and return unused memory to the operating system.

    Python workers are reused across jobs, so large objects would otherwise accumulate.
    """
    _worker_cache.clear()
    pa.default_memory_pool().release_unused()
    # The system pool is the C library's allocator, which NumPy and the tokenizers also use.
    pa.system_memory_pool().release_unused()


def clear_worker_cache() -> None:
    """Call :func:`release_worker_memory` if anything is cached.

    This is a no-op when the cache is empty, so it is cheap enough to call for every chunk.
    """
    if _worker_cache:
        release_worker_memory()


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the directory this library was imported from to the Python workers' ``PYTHONPATH``.

    This supports running from a source checkout. Other machines need ``--py-files`` or an install.
    """
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def map_chunks(
    docs: DataFrame,
    process: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    chunk_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply ``process`` to chunks of whole rows, each with at most ``chunk_bytes`` of ``text``.

    A text over the limit gets its own chunk, so a task's peak memory depends on its longest text.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(process, iter_chunks(batches, chunk_bytes))

    add_library_to_worker_path(docs.sparkSession)
    return docs.mapInArrow(process_batches, schema)


def map_texts(
    text: Column, process: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``process`` to a text column as an Arrow UDF, one chunk at a time."""

    @arrow_udf(result_type)
    def process_all(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process(texts[rows]) for rows in _slice_by_text_size(texts, MEGABYTE)]
        )

    add_library_to_worker_path(SparkSession.active())
    return process_all(text.cast("string"))


def iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole rows based on the byte size of the ``text`` column."""
    for batch in batches:
        for rows in _slice_by_text_size(batch["text"], chunk_bytes):
            yield batch[rows]


def _slice_by_text_size(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)
