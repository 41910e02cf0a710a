"""The normalized tables: split names, parsed dates, and a genre dimension with a junction table."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from martwright.concurrency import run_for_each
from martwright.functions.dates import date_from_parts, day_ordinal, month_number
from martwright.functions.text import first_word, last_word, second_word
from martwright.operators.dimensions import build_dimension, explode_list, rekey_links
from martwright.operators.integrity import (
    ForeignKey,
    topological_batches,
    require_integrity,
)
from martwright.operators.joins import skew_aware_join
from martwright.operators.unions import union_labelled
from martwright.sources.tables import Tables, conform_to_schema
from martwright.sources.text_log import append_and_log, write_text_shards
from martwright.sources.warehouse import Buckets, Layer

SCHEMAS = {
    "people": """nconst string, first_name string, last_name string, birth_year bigint,
        death_year bigint""",
    "films": """title string, director string, release_month bigint, release_date date,
        numerical_date bigint""",
    "actors": "first_name string, last_name string, height_in_cm bigint",
    "actresses": "first_name string, last_name string, height_in_cm bigint, debut_title string",
    "genre": "genre_id string, genre string",
    "genre_join": "genre_id string, tconst string",
    "genre_pairs": "genre string, tconst string",
    "crew_links": "crew_role string, nconst string, tconst string",
    "credits": "tconst string, ordering bigint, nconst string, category string, job string",
}

# Primary keys of the six tables in a full run. Splitting names can cause key collisions, and a
# title can list a genre twice, so duplicate keys are reported rather than removed.
PRIMARY_KEYS = {
    "people": ["nconst"],
    "films": ["title", "director"],
    "actors": ["first_name", "last_name"],
    "actresses": ["first_name", "last_name"],
    "genre": ["genre_id"],
    "genre_join": ["genre_id", "tconst"],
}

DEBUT_FK = ForeignKey(
    "debut", "actresses", "debut_title", "films", "title", parent_is_unique=False
)
LINK_GENRE_FK = ForeignKey("link_genre", "genre_join", "genre_id", "genre", "genre_id")
FOREIGN_KEYS = (DEBUT_FK, LINK_GENRE_FK)


def split_people_names(people: DataFrame) -> DataFrame:
    """Split catalog people's names into first name (first word) and last name (last word)."""
    name = col("primary_name")
    return people.select(
        "nconst", *_name_columns(name, last_word(name)), "birth_year", "death_year"
    )


def split_performer_names(performers: DataFrame) -> DataFrame:
    """Split regional performers' names into first name (first word) and last name (second word)."""
    name = col("full_name")
    return performers.select(*_name_columns(name, second_word(name)), "*").drop(
        "full_name"
    )


def add_release_dates(films: DataFrame) -> DataFrame:
    """Derive the release month number, date and day ordinal, each null if it cannot be parsed."""
    year = col("release_year")
    month = col("release_month")
    day = col("release_day")
    return films.withColumn("release_month", month_number(month)).select(
        "title",
        "director",
        "release_month",
        date_from_parts(year, month, day).alias("release_date"),
        day_ordinal(year, month, day).alias("numerical_date"),
    )


def explode_genres(titles: DataFrame) -> DataFrame:
    """Explode each title's genre list into ``(genre, tconst)`` rows."""
    return explode_list(titles, "genres", "genre", "tconst")


def build_crew_links(titles: DataFrame, people: DataFrame) -> DataFrame:
    """Return ``(crew_role, nconst, tconst)`` rows for directors and writers found in ``people``."""
    links_by_role = {
        role: explode_list(titles, column, "nconst", "tconst", clean=True)
        for role, column in {"director": "directors", "writer": "writers"}.items()
    }
    links = union_labelled(links_by_role, "crew_role")
    return skew_aware_join(links, people.select("nconst"), "nconst", "left_semi")


def build_genre_table(genre_pairs: DataFrame, repeatable: bool = True) -> DataFrame:
    """Build the genre dimension: one row per distinct genre, with a ``genre_id`` surrogate key."""
    return build_dimension(genre_pairs, "genre", "genre_id", repeatable)


def build_normalized_table(name: str, mart: Tables, normalized: Tables) -> DataFrame:
    """Build the plan for one of the six tables, reading at most its parent from ``normalized``."""
    match name:
        case "people":
            return split_people_names(mart["name_basics"])
        case "films":
            return add_release_dates(mart["films"])
        case "actors":
            return split_performer_names(mart["actors"])
        case "actresses":
            return split_performer_names(mart["actresses"].distinct())
        case "genre":
            return build_genre_table(explode_genres(mart["title"]))
        case "genre_join":
            return rekey_links(
                explode_genres(mart["title"]), normalized["genre"], "genre", "genre_id"
            )
    raise KeyError(f"No normalized table {name}")


def store(layer: Layer, name: str, df: DataFrame, log_folder: str) -> DataFrame:
    """Create or append to a table using its declared schema, and log the same rows as text."""
    return append_and_log(layer, name, conform_to_schema(df, SCHEMAS[name]), log_folder)


def normalize_mart(
    mart: Tables,
    layer: Layer,
    log_folder: str | None = None,
    names: Iterable[str] = PRIMARY_KEYS,
) -> None:
    """Write the normalized tables missing from the layer, in dependency order.

    Existing tables are skipped, so resuming an interrupted run does not duplicate rows. The genre
    junction table is bucketed like the titles, so the genre report joins them without a shuffle.
    Given a new ``log_folder``, every table is logged there as text, even if an earlier run wrote it.
    """

    def write_table(name: str) -> None:
        if name not in layer:
            df = conform_to_schema(
                build_normalized_table(name, mart, layer), SCHEMAS[name]
            )
            is_junction_table = name == "genre_join"
            buckets = (
                Buckets.unless_small(mart["title"], "tconst")
                if is_junction_table
                else None
            )
            layer.create(name, df, buckets)
        if log_folder:
            write_text_shards(layer[name], log_folder, name)

    for batch in topological_batches(names, FOREIGN_KEYS):
        run_for_each(layer.spark, batch, write_table)


def migrate_genre_links_to_keys(layer: Layer) -> DataFrame:
    """If ``genre_join`` still holds genre names, write ``genre`` and switch to surrogate keys."""
    links = layer["genre_join"]
    if "genre" in links.columns:
        genres = layer.replace("genre", build_genre_table(links))
        links = layer.replace(
            "genre_join", rekey_links(links, genres, "genre", "genre_id")
        )
    require_integrity(layer, {"genre": PRIMARY_KEYS["genre"]}, [LINK_GENRE_FK])
    return links


def _name_columns(full_name: Column, last_name: Column) -> list[Column]:
    return [first_word(full_name).alias("first_name"), last_name.alias("last_name")]
