"""Directory management and materialization on the cluster's shared file system.

Files are never overwritten, and a directory is deleted only by the run that created it.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from posixpath import join

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from martwright.sizes import is_small

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Write option that forces a _SUCCESS marker, even if markers are disabled on the cluster.
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


class OwnedFolders:
    """Tracks the directories allocated by this run, which are the only ones it may delete."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._made: list[str] = []

    def new(self, parent: str, prefix: str) -> str:
        """Allocate and track a unique path under ``parent``."""
        folder = join(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._made.append(folder)
        return folder

    def remove(self, predicate: Callable[[str], bool] = lambda folder: True) -> None:
        """Delete the tracked directories that match ``predicate`` (all of them by default)."""
        for folder in list(filter(predicate, self._made)):
            file_system, path = _resolve_hadoop_path(self.spark, folder)
            file_system.delete(path, True)
            self._made.remove(folder)


_folders_to_clean_up: ContextVar[OwnedFolders] = ContextVar("folders_to_clear")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, whose tasks all run on this machine, may fall back on a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    parent = join(shared_folder(spark), "martwright")
    return _folders_to_clean_up.get(OwnedFolders(spark)).new(parent, prefix)


@contextmanager
def clearing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the ``with`` block on exit.

    DataFrames may still depend on those directories, so write or show them inside the block.
    """
    owned_folders = OwnedFolders(spark)
    token = _folders_to_clean_up.set(owned_folders)
    try:
        yield
    finally:
        _folders_to_clean_up.reset(token)
        owned_folders.remove()


def write_folder(df: DataFrame, folder: str, file_format: str = "parquet") -> DataFrame:
    """Write a DataFrame to a new directory with a ``_SUCCESS`` marker and read it back."""
    df.write.save(folder, file_format, **MARK_SUCCESS)
    return df.sparkSession.read.load(folder, file_format, df.schema)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a scratch directory and read it back.

    This truncates the lineage, freezes nondeterministic values, survives executor loss and gives
    Spark accurate size statistics for planning the next join.
    """
    return write_folder(df, scratch_folder(df.sparkSession, prefix))


def materialize_counted(
    df: DataFrame, prefix: str, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count rows (matching ``where``, if given) in one pass."""
    observation = Observation()
    count = F.count("*") if where is None else count_if(where)
    return (
        materialize(df.observe(observation, count.alias("rows")), prefix),
        observation.get["rows"],
    )


def measured(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame to get accurate size statistics, unless it is already small.

    Spark estimates a filtered table at its unfiltered size. With accurate statistics, the output
    of a selective filter is broadcast and the other side of the join is never shuffled. If the
    output turns out to be large, the join shuffles as usual.
    """
    return df if is_small(df) else materialize(df, prefix)


def choose_text_compression(*sources: DataFrame) -> str | None:
    """Return the codec for text output: gzip, or None if all sources are small."""
    return None if all(map(is_small, sources)) else "gzip"


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories, or [] if ``folder`` is missing."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    entries = file_system.listStatus(path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join(folder, "_SUCCESS"))


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files under ``folder``."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, so the catalog and writers resolve the same location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
