"""Reports on the title catalog: series, types, regions, credits and contributors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
)

from martwright.functions.text import MISSING, split_list
from martwright.operators.joins import skew_aware_join
from martwright.operators.pairs import first_matches
from martwright.operators.profiling import key_sketch
from martwright.operators.ranking import MEAN_DECIMALS, above_group_mean
from martwright.operators.unions import union_labelled
from martwright.sources.storage import measured

# Credit categories that count as cast.
CAST_CATEGORIES = ("actor", "actress")


def longest_series(
    episodes: DataFrame, titles: DataFrame, more_than: int, k: int
) -> DataFrame:
    """Return the top ``k`` series by episode count. Episode and series must exist in ``titles``."""
    return (
        episodes.join(titles, "tconst", "left_semi")
        .groupBy("parent_tconst")
        .agg(count("*").alias("num_episodes"))
        .filter(col("num_episodes") > more_than)
        .join(
            titles.select(col("tconst").alias("parent_tconst")),
            "parent_tconst",
            "left_semi",
        )
        .orderBy(desc("num_episodes"), "parent_tconst")
        .limit(k)
    )


def rating_by_series_length(episodes: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the series count, mean series rating and mean episode rating per episode count."""
    ratings = titles.select("tconst", "average_rating")
    series_stats = (
        episodes.join(ratings, "tconst")
        .groupBy(col("parent_tconst").alias("tconst"))
        .agg(
            count("*").alias("num_episodes"),
            F.sum("average_rating").alias("rating_sum"),
            count("average_rating").alias("rated"),
        )
    )
    return (
        series_stats.join(ratings, "tconst")
        .groupBy("num_episodes")
        .agg(
            count("*").alias("series_count"),
            avg("average_rating").alias("series_rating"),
            try_divide(F.sum("rating_sum"), F.sum("rated")).alias("episode_rating"),
        )
    )


def above_type_average(titles: DataFrame) -> DataFrame:
    """Return the titles rated above the mean for their type, ordered by type."""
    ratings = titles.select("tconst", "original_title", "title_type", "average_rating")
    return above_group_mean(ratings, "title_type", "average_rating").orderBy(
        "title_type", "tconst"
    )


def rating_by_adult_flag(titles: DataFrame, started_after: int) -> DataFrame:
    """Return the mean rating and total votes, grouped by ``is_adult``."""
    return (
        titles.filter(col("start_year") > started_after)
        .groupBy("is_adult")
        .agg(
            avg("average_rating").alias("average_rating"),
            F.sum("num_votes").alias("total_attention"),
        )
    )


def top_rated(
    basics: DataFrame, ratings: DataFrame, title_type: str, k: int
) -> DataFrame:
    """Return the ``k`` highest-rated titles of the given type."""
    return (
        basics.filter(col("title_type") == title_type)
        .join(ratings, "tconst")
        .select("tconst", "title_type", "primary_title", "average_rating", "num_votes")
        .orderBy(desc("average_rating"), "tconst")
        .limit(k)
    )


def region_totals(aliases: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the mean rating and total votes per region, counting a title once per alias row."""
    title_regions = aliases.select(col("title_id").alias("tconst"), "region_code")
    return (
        skew_aware_join(title_regions, ratings, "tconst")
        .groupBy("region_code")
        .agg(
            avg("average_rating").alias("average_rating"),
            F.sum("num_votes").alias("total_votes"),
        )
    )


def most_voted_regions(totals: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows of :func:`region_totals` by total votes."""
    return totals.orderBy(desc("total_votes"), asc_nulls_last("region_code")).limit(k)


def best_rated_regions(totals: DataFrame, more_votes_than: int, k: int) -> DataFrame:
    """Return the ``k`` highest-rated rows of :func:`region_totals` above the vote threshold."""
    return (
        totals.filter(col("total_votes") > more_votes_than)
        .orderBy(
            F.round("average_rating", MEAN_DECIMALS).desc(),
            asc_nulls_last("region_code"),
        )
        .limit(k)
    )


def people_per_region(aliases: DataFrame, credits: DataFrame) -> DataFrame:
    """Estimate the number of distinct people credited on titles with an alias in each region.

    Credits are pre-aggregated to one HyperLogLog sketch per title, which avoids a many-to-many
    join with the aliases.
    """
    regional_aliases = aliases.filter(col("region_code") != MISSING)
    title_regions = regional_aliases.select(
        col("title_id").alias("tconst"), "region_code"
    )
    sketches = credits.groupBy("tconst").agg(key_sketch(["nconst"]).alias("people"))
    return (
        skew_aware_join(
            title_regions.distinct(), sketches, "tconst", profile=title_regions
        )
        .groupBy("region_code")
        .agg(hll_sketch_estimate(hll_union_agg("people")).alias("approx_people"))
    )


def first_episode_credits(
    credits: DataFrame, episodes: DataFrame, category: str, k: int
) -> DataFrame:
    """Return the first ``k`` episode credits in ``category``, by billing order."""
    filtered = credits.filter(col("category") == category)
    return (
        skew_aware_join(filtered, episodes, "tconst")
        .orderBy("ordering", "tconst")
        .limit(k)
    )


def first_regional_credits(
    credits: DataFrame, aliases: DataFrame, region: str, k: int
) -> DataFrame:
    """Join credits to title aliases in ``region`` and return the first ``k`` by billing order."""
    renamed_credits = credits.withColumnRenamed("ordering", "credit_ordering")
    regional_aliases = aliases.filter(col("region_code") == region).withColumnsRenamed(
        {"title_id": "tconst", "ordering": "alias_ordering", "title": "alias_title"}
    )
    order_by = ["credit_ordering", "tconst", "alias_ordering"]
    pairs = first_matches(renamed_credits, regional_aliases, "tconst", order_by, k)
    return pairs.select(
        *regional_aliases.columns, *renamed_credits.drop("tconst").columns
    )


def credits_with_names(credits: DataFrame, people: DataFrame) -> DataFrame:
    """Left join credits to person names, flagging matched rows with ``person_found``."""
    names = people.select("nconst", "primary_name", lit(True).alias("person_found"))
    projected = credits.select("tconst", "ordering", "nconst", "category")
    return skew_aware_join(projected, names, "nconst", "left").fillna(
        {"person_found": False}
    )


def filmography(credits: DataFrame, people: DataFrame, titles: DataFrame) -> DataFrame:
    """Return distinct (cast member, title) pairs, excluding unmatched people and titles."""
    roles = _cast_roles(credits)
    with_names = skew_aware_join(
        roles, people.select("nconst", "primary_name"), "nconst"
    )
    with_titles = skew_aware_join(
        with_names, titles.select("tconst", "primary_title"), "tconst", profile=roles
    )
    return with_titles.select(
        "nconst", "primary_name", "tconst", "primary_title"
    ).distinct()


def rating_by_contributor(
    titles: DataFrame, credits: DataFrame, people: DataFrame, min_titles: int
) -> DataFrame:
    """Return mean rating and total votes over rated titles per director, writer and cast member."""
    metric_cols = ["average_rating", "num_votes"]
    rated = titles.filter(col("average_rating").isNotNull())
    rated = measured(
        rated.select("tconst", "directors", "writers", *metric_cols), "rated-titles"
    )

    def explode_contributors(column: str) -> DataFrame:
        person_id = explode(array_distinct(split_list(col(column))))
        return rated.select(person_id.alias("nconst"), *metric_cols)

    cast = skew_aware_join(
        _cast_roles(credits), rated.select("tconst", *metric_cols), "tconst"
    )
    contributions = {
        "director": explode_contributors("directors"),
        "writer": explode_contributors("writers"),
        "cast": cast.distinct().drop("tconst"),
    }
    return (
        union_labelled(contributions, "credit_role")
        .groupBy("nconst", "credit_role")
        .agg(
            count("*").alias("title_count"),
            avg("average_rating").alias("average_rating"),
            F.sum("num_votes").alias("num_votes"),
        )
        .filter(col("title_count") >= min_titles)
        .join(people, "nconst")
        .select("nconst", "credit_role", "primary_name", "title_count", *metric_cols)
    )


def _cast_roles(credits: DataFrame) -> DataFrame:
    return credits.filter(col("category").isin(*CAST_CATEGORIES)).select(
        "nconst", "tconst"
    )
