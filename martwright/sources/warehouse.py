"""Versioned tables and views, grouped into layers such as staging, mart and reports.

A layer is a catalog database of external tables. Spark cannot overwrite files that it is reading,
so a table is replaced by writing a new version directory and updating its catalog location::

    <warehouse>/<layer>/<table>/v000001
    <warehouse>/<layer>/<table>/v000002-by-tconst-200    (in 200 buckets)

The current version is the latest committed directory. A failed job therefore leaves the previous
version intact, and a new session can discover the tables even without a persistent metastore.
Concurrent writes to the same table are not supported.
"""

import hashlib
import json
import logging
import re
import secrets
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from posixpath import basename, join
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.concurrency import run_for_each
from martwright.sizes import is_small, shuffle_partitions
from martwright.sources import storage
from martwright.sources.tables import conform_to_schema

logger = logging.getLogger(__name__)

_VERSION_FOLDER = re.compile(
    r"v(?P<number>[0-9]+)(-by-(?P<column>\w+)-(?P<count>[0-9]+))?"
)
_IDENTIFIER = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_ATTEMPT_ID = "mapreduce.job.application.attempt.id"


@dataclass(frozen=True)
class Buckets:
    """A spec for hash-bucketing a table on one column, so joins and groupings on it avoid a shuffle.

    Each bucket is processed by a single task, so the column must not be skewed.
    """

    column: str
    count: int

    @classmethod
    def unless_small(cls, df: DataFrame, column: str) -> "Buckets | None":
        """Return a spec with one bucket per shuffle partition, or None if broadcastable."""
        if is_small(df.select(column)):
            return None
        max_buckets = int(
            df.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        return cls(column, min(shuffle_partitions(df.sparkSession), max_buckets))

    def __str__(self) -> str:
        return f"CLUSTERED BY (`{self.column}`) INTO {self.count} BUCKETS"


class Layer:
    """The tables and views of one catalog database, stored under one directory.

    ``schemas`` maps table names to schemas. JSON tables require one, as their files are untyped.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str,
        file_format: str = "parquet",
        schemas: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.database = _validate_identifier(database)
        self.location = storage.qualify_path(spark, location)
        self.file_format = _validate_identifier(file_format)
        self.schemas = schemas or {}
        self._registered: dict[str, tuple[str, StructType]] = {}
        self._catalog_lock = RLock()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION :location",
            args={"location": self.location},
        )

    def __contains__(self, name: str) -> bool:
        return self._current_folder(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        """Return a snapshot of the table. Later writes are not visible in this DataFrame."""
        folder, schema = self._attach(name)
        if not _parse_bucket_spec(folder):
            return self.spark.read.load(folder, self.file_format, schema)
        # Spark reads bucket specs only from the catalog entry, which another load may have replaced.
        if self._catalog_location(self._qualified(name)) != folder:
            self._register(name, folder, schema)
        return self.spark.table(self._qualified(name))

    def lacking(self, names: Iterable[str]) -> list[str]:
        """Return the given table names that have no committed version."""
        return [name for name in names if name not in self]

    def sql_name(self, name: str) -> str:
        """Register the table if needed and return its qualified SQL name."""
        self._attach(name)
        return self._qualified(name)

    def table_names(self) -> list[str]:
        """Return the names of the stored tables."""
        folders = filter(
            _IDENTIFIER.fullmatch, storage.list_subfolders(self.spark, self.location)
        )
        return [name for name in folders if name in self]

    def register_all(self) -> None:
        """Register every stored table for SQL, even if the session began with an empty catalog."""
        for name in self.table_names():
            self._attach(name)

    def create(
        self, name: str, df: DataFrame, buckets: Buckets | None = None
    ) -> DataFrame:
        """Create a table from a DataFrame and return it. Raises ValueError if the table exists."""
        if name in self:
            raise ValueError(f"Table {self.database}.{name} already exists")
        return self.replace(name, df, buckets)

    def replace(
        self,
        name: str,
        df: DataFrame,
        buckets: Buckets | None = None,
        compression: str | None = None,
    ) -> DataFrame:
        """Create or replace a table and return it. ``df`` may read from the table itself.

        ``compression`` overrides the file format's default codec.
        """
        options = storage.MARK_SUCCESS | (
            {"compression": compression} if compression else {}
        )
        if name in self.schemas:
            df = conform_to_schema(df, self.schemas[name])
        folder = self._next_folder(name, buckets)
        if buckets:
            self._write_buckets(df, folder, buckets, options)
        else:
            df.write.save(folder, self.file_format, **options)
        self._register(name, folder, df.schema.toNullable())
        logger.info("Stored %s.%s in %s", self.database, name, folder)
        table_df = self[name]
        # An empty bucketed write leaves no files for schema inference, so rewrite it unbucketed.
        return (
            self.replace(name, table_df)
            if buckets and not table_df.inputFiles()
            else table_df
        )

    def rewrite(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the rows of an existing table and return it, preserving its bucketing."""
        return self.replace(name, df, _parse_bucket_spec(self._attach(name)[0]))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Create or replace several tables concurrently."""
        return run_for_each(
            self.spark, tables, lambda name: self.replace(name, tables[name])
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the full table.

        Columns are matched by name and cast to the table's types; missing columns become null.
        Existing files are not rewritten, and a bucketed table gains at most one file per bucket.
        """
        if name not in self:
            return self.replace(name, df)
        folder, schema = self._attach(name)
        conformed_df = conform_to_schema(df, schema)
        # With a shared attempt ID, Hadoop would also commit task output left by a killed append.
        attempt_id = secrets.randbits(31)
        if buckets := _parse_bucket_spec(folder):
            self._add_to_buckets(conformed_df, folder, buckets, attempt_id)
        else:
            conformed_df.write.save(
                folder, self.file_format, mode="append", **{_ATTEMPT_ID: attempt_id}
            )
        # Unlike REFRESH TABLE, this exposes the new files only to DataFrames created from now on.
        table = self._qualified(name)
        self.spark.sql(
            f"ALTER TABLE {table} SET TBLPROPERTIES ('last_append' = '{attempt_id}')"
        )
        return self[name]

    def publish_view(self, name: str, query: str, replace: bool = True) -> DataFrame:
        """Publish a SQL query as a named view and return the view."""
        statement = "CREATE OR REPLACE VIEW" if replace else "CREATE VIEW"
        self.spark.sql(f"{statement} {self._qualified(name)} AS {query}")
        return self.view(name)

    def view(self, name: str) -> DataFrame:
        """Return a published view, evaluated against the current table versions."""
        return self.spark.table(self._qualified(name))

    def superseded_folders(self, name: str, versions_to_keep: int = 1) -> list[str]:
        """Return directories older than the retained committed versions, for a retention job."""
        folders = self._folders(name)
        committed = [
            folder for folder in folders if storage.is_committed(self.spark, folder)
        ]
        retained = committed[-max(1, versions_to_keep) :]
        return folders[: folders.index(retained[0])] if retained else []

    def _qualified(self, name: str) -> str:
        return f"`{self.database}`.`{_validate_identifier(name)}`"

    def _folders(self, name: str) -> list[str]:
        """Return the table's version directories, including uncommitted ones, oldest first."""
        table_root = join(self.location, _validate_identifier(name))
        versions = filter(
            _VERSION_FOLDER.fullmatch, storage.list_subfolders(self.spark, table_root)
        )
        return sorted(
            (join(table_root, version) for version in versions),
            key=_parse_version_number,
        )

    def _current_folder(self, name: str) -> str | None:
        newest_first = reversed(self._folders(name))
        return next(
            (f for f in newest_first if storage.is_committed(self.spark, f)), None
        )

    def _next_folder(self, name: str, buckets: Buckets | None) -> str:
        version = max(map(_parse_version_number, self._folders(name)), default=0) + 1
        suffix = (
            f"-by-{_validate_identifier(buckets.column)}-{buckets.count}"
            if buckets
            else ""
        )
        return join(self.location, name, f"v{version:06d}{suffix}")

    def _write_buckets(
        self, df: DataFrame, folder: str, buckets: Buckets, options: dict
    ) -> None:
        """Write one file per bucket via a temporary table, as Spark only buckets catalog tables."""
        temp_table = self._qualified(f"draft_{secrets.token_hex(8)}")
        writer = df.repartition(buckets.count, buckets.column).write
        writer = writer.bucketBy(buckets.count, buckets.column).sortBy(buckets.column)
        writer.saveAsTable(temp_table, self.file_format, path=folder, **options)
        self.spark.sql(f"DROP TABLE {temp_table}")

    def _add_to_buckets(
        self, df: DataFrame, folder: str, buckets: Buckets, attempt_id: int
    ) -> None:
        """Append bucket files via a temporary table, the only way to pass options to an insert."""
        temp_table = self._qualified(f"draft_{secrets.token_hex(8)}")
        self.spark.sql(
            f"""CREATE TABLE {temp_table} ({df.schema.toNullable().toDDL()}) USING {self.file_format}
            OPTIONS ('{_ATTEMPT_ID}' = '{attempt_id}') {buckets} LOCATION :folder""",
            args={"folder": folder},
        )
        try:
            df.repartition(buckets.count, buckets.column).write.insertInto(temp_table)
        finally:
            self.spark.sql(f"DROP TABLE {temp_table}")

    def _attach(self, name: str) -> tuple[str, StructType]:
        """Register the table's current version if needed and return its directory and schema."""
        folder = self._current_folder(name)
        if folder is None:
            raise KeyError(f"No table {name} in {self.location}")
        with self._catalog_lock:
            if name not in self._registered or self._registered[name][0] != folder:
                table_df = self.spark.read.load(
                    folder, self.file_format, self.schemas.get(name)
                )
                self._register(name, folder, table_df.schema)
            return self._registered[name]

    def _register(self, name: str, folder: str, schema: StructType) -> None:
        """Set the table's catalog location, atomically unless its schema or bucketing changed."""
        table = self._qualified(name)
        buckets = _parse_bucket_spec(folder)
        args = {"folder": folder}
        with self._catalog_lock:
            old_location = self._catalog_location(table)
            if (
                old_location
                and _parse_bucket_spec(old_location) == buckets
                and self.spark.table(table).schema == schema
            ):
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION :folder", args=args)
            else:
                if old_location:
                    self.spark.sql(f"DROP TABLE {table}")
                definition = (
                    f"({schema.toDDL()}) USING {self.file_format} {buckets or ''}"
                )
                self.spark.sql(
                    f"CREATE TABLE {table} {definition} LOCATION :folder", args=args
                )
            self._registered[name] = (folder, schema)

    def _catalog_location(self, table: str) -> str | None:
        if not self.spark.catalog.tableExists(table):
            return None
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").collect()[0][0]
        )
        # Dropping a managed table would delete data files that this layer does not own.
        if metadata["type"] != "EXTERNAL":
            raise ValueError(f"{table} exists and is not an external table")
        return metadata["location"]


class Warehouse:
    """A directory of layers. Layer ``mart`` of warehouse ``movies`` is database ``movies_mart``.

    The default name is derived from the location, so two warehouses never share a database.
    """

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self.spark = spark
        self.location = storage.qualify_path(spark, location)
        self.name = (
            name or f"warehouse_{hashlib.sha1(self.location.encode()).hexdigest()[:12]}"
        )
        self._layers: dict[str, Layer] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space, for runs with no output location."""
        return cls(spark, storage.scratch_folder(spark, "warehouse"))

    @property
    def log_folder(self) -> str:
        """The directory for the text logs of this warehouse's tables."""
        return join(self.location, "logs")

    def layer_names(self) -> list[str]:
        """Return the names of the layers that have a directory in this warehouse."""
        folders = filter(
            _IDENTIFIER.fullmatch, storage.list_subfolders(self.spark, self.location)
        )
        return [name for name in folders if name != basename(self.log_folder)]

    def layer(
        self,
        name: str,
        file_format: str = "parquet",
        schemas: Mapping[str, str] | None = None,
    ) -> Layer:
        """Return a layer, creating its database if needed. The first call sets its format."""
        if name not in self._layers:
            database = f"{self.name}_{name}"
            location = join(self.location, name)
            self._layers[name] = Layer(
                self.spark, database, location, file_format, schemas
            )
        return self._layers[name]


def _parse_version_number(folder: str) -> int:
    return int(_VERSION_FOLDER.fullmatch(basename(folder))["number"])


def _parse_bucket_spec(folder: str) -> Buckets | None:
    match = _VERSION_FOLDER.fullmatch(basename(folder))
    return (
        Buckets(match["column"], int(match["count"]))
        if match and match["column"]
        else None
    )


def _validate_identifier(name: str) -> str:
    if not _IDENTIFIER.fullmatch(name):
        raise ValueError(f"Not a valid name in the catalog: {name!r}")
    return name
