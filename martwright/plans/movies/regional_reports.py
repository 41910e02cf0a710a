"""Regional cinema reports. Films and performers have no shared IDs, so joins use text columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    trim,
    zeroifnull,
)

from martwright.functions.text import split_list
from martwright.operators.joins import skew_aware_join
from martwright.operators.pairs import first_matches
from martwright.operators.regression import correlate_across_join

# Placeholder used in the films file for a missing director.
UNKNOWN_DIRECTOR = "Unknown"


def directors_starting_after(films: DataFrame, year: int, k: int) -> DataFrame:
    """Return the first ``k`` directors by name whose earliest film was released after ``year``."""
    return (
        films.groupBy("director")
        .agg(F.min("release_year").alias("first_year"))
        .filter(col("first_year") > year)
        .orderBy(asc_nulls_first("director"))
        .limit(k)
    )


def prolific_directors(films: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` known directors by number of film rows with a non-null title."""
    return (
        films.filter(col("director") != UNKNOWN_DIRECTOR)
        .groupBy("director")
        .agg(count("title").alias("title_count"))
        .orderBy(desc("title_count"), "director")
        .limit(k)
    )


def common_heights(actors: DataFrame, min_actors: int, k: int) -> DataFrame:
    """Return the ``k`` greatest heights shared by at least ``min_actors`` actors."""
    return (
        actors.filter(col("height_in_cm").isNotNull())
        .groupBy("height_in_cm")
        .agg(count("*").alias("actor_count"))
        .filter(col("actor_count") >= min_actors)
        .orderBy(desc("height_in_cm"))
        .limit(k)
    )


def earliest_debuts(
    films: DataFrame, actresses: DataFrame, genre: str, k: int
) -> DataFrame:
    """Join films in ``genre`` to actresses on debut title and return the ``k`` earliest matches."""
    sort_columns = ["release_year", "title", "director", "full_name", "height_in_cm"]
    sort_columns += ["release_month", "release_day", "cast_list"]
    debuts = actresses.withColumnRenamed("debut_title", "title")
    pairs = first_matches(
        films.filter(col("genre") == genre), debuts, "title", sort_columns, k
    )
    return pairs.select(*films.columns, "full_name", "height_in_cm")


def debut_match_counts(films: DataFrame, actresses: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` actress names by number of film rows matching their debut titles.

    Films are pre-aggregated by title to avoid join fan-out.
    """
    counts = films.groupBy(col("title").alias("debut_title")).agg(
        count("*").alias("films")
    )
    debuts = actresses.select("full_name", "debut_title")
    return (
        skew_aware_join(debuts, counts, "debut_title")
        .groupBy("full_name")
        .agg(F.sum("films").alias("film_count"))
        .orderBy(desc("film_count"), asc_nulls_last("full_name"))
        .limit(k)
    )


def cast_list_matches(films: DataFrame, actors: DataFrame) -> DataFrame:
    """Return distinct film-actor pairs for cast members found in ``actors`` by trimmed name."""
    cast_member = explode(split_list(col("cast_list")))
    film_cast = films.select("title", "director", cast_member.alias("item"))
    film_cast = film_cast.select("title", "director", trim("item").alias("actor_name"))
    names = actors.select(trim("full_name").alias("actor_name")).filter(
        col("actor_name") != ""
    )
    return skew_aware_join(
        film_cast, names.distinct(), "actor_name", "left_semi"
    ).distinct()


def title_match_histogram(films: DataFrame, titles: DataFrame) -> DataFrame:
    """Count films by ``catalog_matches``, their number of exact title matches in the catalog."""
    film_counts = films.groupBy("title").agg(count("*").alias("films"))
    catalog_counts = titles.groupBy(col("primary_title").alias("title")).count()
    return (
        film_counts.join(catalog_counts, "title", "left")
        .groupBy(zeroifnull("count").alias("catalog_matches"))
        .agg(F.sum("films").alias("film_count"))
        .orderBy("catalog_matches")
    )


def release_date_correlation(dated_films: DataFrame, titles: DataFrame) -> DataFrame:
    """Correlate release date ordinals with catalog ratings and vote counts, joining on title."""
    release_dates = dated_films.select("title", "numerical_date")
    ratings = titles.select(
        col("primary_title").alias("title"), "average_rating", "num_votes"
    )
    correlations = correlate_across_join(
        release_dates.filter(col("numerical_date").isNotNull()),
        "numerical_date",
        ratings.filter(col("average_rating").isNotNull()),
        ["average_rating", "num_votes"],
        on="title",
    )
    return correlations.toDF("pair_count", "rating_correlation", "votes_correlation")
