"""Record linkage between each regional film and its most likely catalog title.

The two sources share no join key. Joining on the exact title, as the published views do, misses
spelling variants and fans out when several titles share a name. A link table avoids both problems.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_and,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from martwright.functions.text import normalize_name
from martwright.operators.joins import skew_aware_join
from martwright.sources.storage import materialize

# Film title types in match priority order. All other types rank last.
FILM_TYPES = ("movie", "tvMovie", "video", "short")


def link_films(films: DataFrame, titles: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return every film with its best match's ``tconst`` and ``title_type``, or null if unmatched.

    A title matches if its primary title, original title or an alias equals the film's title,
    ignoring case, accents and spacing. Candidates are limited to the highest-priority matching
    type, so an episode or game is selected only if no film type matches. If any candidates started
    in the film's release year, only those are kept and ``same_year`` is true. Candidates are ranked
    by primary title match, then most votes, then lowest id. ``by_alias`` flags a best match on a
    non-primary title, and ``candidates`` is the number of titles ranked.
    """
    normalized_films = _with_normalized_name(
        films.select("title", "director", "release_year"), "title"
    )
    best_per_year = materialize(
        _best_match_per_name_and_year(normalized_films, titles, aliases),
        "title-matches",
    )
    best_match = F.min("of_year.best")
    candidate_count = F.sum("of_year.candidates")
    any_year_aggs = best_match.alias("best"), candidate_count.alias("candidates")
    best_per_name = (
        best_per_year.groupBy("name", "type_rank")
        .agg(struct(*any_year_aggs).alias("of_any_year"))
        .groupBy("name")
        .agg(F.min("type_rank"), min_by("of_any_year", "type_rank"))
        .toDF("name", "type_rank", "of_any_year")
    )
    linked = materialize(
        skew_aware_join(normalized_films, best_per_name, "name", "left"), "named-films"
    )
    linked = skew_aware_join(
        linked, best_per_year, ["name", "type_rank", "release_year"], "left"
    )
    match = coalesce("of_year", "of_any_year")
    return linked.select(
        "title",
        "director",
        match["best"]["tconst"].alias("tconst"),
        match["best"]["title_type"].alias("title_type"),
        isnotnull("of_year").alias("same_year"),
        match["best"]["by_alias"].alias("by_alias"),
        zeroifnull(match["candidates"]).alias("candidates"),
    )


def _best_match_per_name_and_year(
    films: DataFrame, titles: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Reduce the catalog to the best match per name, type rank and year to avoid join fan-out."""
    title_cols = ["tconst", "title_type", "start_year", "num_votes"]
    titles = materialize(
        titles.select(*title_cols, "primary_title", "original_title"), "titles"
    )
    title_names = titles.selectExpr(
        "tconst", "stack(2, primary_title, false, original_title, true)"
    )
    all_names = title_names.union(aliases.select("title_id", "title", lit(True)))
    normalized_names = _with_normalized_name(
        all_names.toDF("tconst", "name", "by_alias"), "name"
    )
    matched_names = skew_aware_join(
        normalized_names, films.select("name").distinct(), "name", "left_semi"
    )

    most_votes_first = isnull("num_votes"), bitwise_not("num_votes")
    best_match = F.min(
        struct("by_alias", *most_votes_first, "tconst", "title_type")
    ).alias("best")
    rank_exprs = (
        when(col("title_type") == name, rank) for rank, name in enumerate(FILM_TYPES)
    )
    type_rank = coalesce(*rank_exprs, lit(len(FILM_TYPES))).alias("type_rank")
    return (
        skew_aware_join(
            matched_names, titles.select(title_cols), "tconst", profile=normalized_names
        )
        .groupBy(*title_cols, "name")
        .agg(bool_and("by_alias").alias("by_alias"))
        .groupBy("name", type_rank, col("start_year").alias("release_year"))
        .agg(struct(best_match, count("*").alias("candidates")).alias("of_year"))
    )


def _with_normalized_name(df: DataFrame, title_col: str) -> DataFrame:
    """Materialize the normalized title as ``name`` so joins and filters do not recompute it."""
    return materialize(df.withColumn("name", normalize_name(col(title_col))), "names")
