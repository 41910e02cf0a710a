"""Load the ten raw movie inputs from delimited dumps or Parquet into staging tables."""

from collections.abc import Iterable
from itertools import product
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.concurrency import run_for_each
from martwright.sources.delimited import (
    CSV,
    QUOTED_TSV,
    TSV,
    Dialect,
    read_with_schema,
    read_with_inferred_schema,
)
from martwright.sources.storage import exists
from martwright.sources.tables import (
    ParquetFolder,
    Tables,
    column_names,
    conform_to_schema,
)
from martwright.sources.warehouse import Layer

# Years, runtimes and episode numbers are staged as strings because they contain \N in the dumps.
SCHEMAS = {
    "name_basics": """nconst string, primary_name string, birth_year string, death_year string,
        primary_profession string, known_for_titles string""",
    "title_akas": """title_id string, ordering bigint, title string, region_code string,
        language_code string, alias_types string, alias_attributes string,
        is_original_title string""",
    "title_basics": """tconst string, title_type string, primary_title string,
        original_title string, is_adult bigint, start_year string, end_year string,
        runtime_minutes string, genres string""",
    "title_crew": "tconst string, directors string, writers string",
    "title_episode": """tconst string, parent_tconst string, season_number string,
        episode_number string""",
    "title_principals": """tconst string, ordering bigint, nconst string, category string,
        job string, character_names string""",
    "title_ratings": "tconst string, average_rating double, num_votes bigint",
    "films": """title string, director string, release_year bigint, genre string,
        release_month string, release_day bigint, cast_list string""",
    "actors": "full_name string, height_in_cm bigint",
    "actresses": "full_name string, height_in_cm bigint, debut_title string",
}

# Dumps grouped by read method. Quotes are literal characters in every TSV except the crew dump.
DECLARED_SCHEMA_DUMPS = {
    "name_basics": TSV,
    "title_akas": TSV,
    "title_basics": TSV,
    "title_crew": QUOTED_TSV,
    "title_episode": TSV,
}
INFERRED_SCHEMA_DUMPS = ("title_principals", "title_ratings")
REGIONAL_FILES = ("films", "actors", "actresses")

# Maps sanitized source headers to mart column names.
SOURCE_COLUMN_MAPPING = {
    "averageRating": "average_rating",
    "numVotes": "num_votes",
    "Title": "title",
    "Director": "director",
    "Year": "release_year",
    "Genre": "genre",
    "Release_Month": "release_month",
    "Release_Date": "release_day",
    "Cast": "cast_list",
    "Name": "full_name",
    "Height_in_cm_": "height_in_cm",
    "Debut_aslead_role": "debut_title",
}

_PARQUET_SCHEMAS = {
    **SCHEMAS,
    "regional_films": SCHEMAS["films"],
    "regional_performers": SCHEMAS["actresses"] + ", file_name string",
}


class DelimitedInputs:
    """Reader for a folder of ``<table>.tsv`` dumps and ``<table>.csv`` regional files.

    Each input may be a file or a folder of files, and may keep its download name, such as
    ``title.basics.tsv.gz``. Spark reads each compressed file in a single task, so decompress or
    split large ones. Regional files are also unsplittable unless ``csv`` is a single-line dialect.
    """

    def __init__(self, spark: SparkSession, folder: str, csv: Dialect = CSV):
        self.spark = spark
        self.folder = folder
        self.csv = csv

    def __getitem__(self, name: str) -> DataFrame:
        if name in REGIONAL_FILES:
            return read_with_inferred_schema(
                self.spark, self._find(name, "csv"), self.csv
            )
        path = self._find(name, "tsv")
        if name in INFERRED_SCHEMA_DUMPS:
            return read_with_inferred_schema(self.spark, path, TSV)
        return read_with_schema(
            self.spark, path, DECLARED_SCHEMA_DUMPS[name], SCHEMAS[name]
        )

    def _find(self, name: str, extension: str) -> str:
        for stem, gzip_suffix in product((name, name.replace("_", ".")), ("", ".gz")):
            if exists(
                self.spark,
                path := join(self.folder, f"{stem}.{extension}{gzip_suffix}"),
            ):
                return path
        raise FileNotFoundError(f"No {name}.{extension} in {self.folder}")


class ParquetInputs:
    """Reader for Parquet inputs, where ``regional_performers`` holds both actors and actresses."""

    def __init__(self, spark: SparkSession, folder: str):
        self.files = ParquetFolder(spark, folder, _PARQUET_SCHEMAS)

    def __getitem__(self, name: str) -> DataFrame:
        if name in ("actors", "actresses"):
            performers = self.files["regional_performers"].filter(
                col("file_name") == name
            )
            return performers.select(column_names(SCHEMAS[name]))
        return self.files["regional_films" if name == "films" else name]


def stage_inputs(
    inputs: Tables, layer: Layer, names: Iterable[str] = SCHEMAS
) -> dict[str, DataFrame]:
    """Create or replace staging tables from the unmodified inputs and return them by name."""
    return run_for_each(
        layer.spark, names, lambda name: layer.replace(name, inputs[name])
    )


def read_staging_table(staging: Tables, name: str) -> DataFrame:
    """Read a staging table with the schema the mart expects, regardless of source format."""
    df = staging[name]
    if name not in (*REGIONAL_FILES, "title_ratings"):
        return df
    renamed = df.withColumnsRenamed(SOURCE_COLUMN_MAPPING).select(
        column_names(SCHEMAS[name])
    )
    return conform_to_schema(renamed, SCHEMAS[name])
