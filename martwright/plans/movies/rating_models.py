"""Linear regression models that explain title ratings and predict them for unrated titles."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    map_from_arrays,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from martwright.functions.text import MISSING, split_list
from martwright.operators.joins import skew_aware_join
from martwright.operators.regression import least_squares
from martwright.operators.unions import union_all, union_labelled
from martwright.plans.movies.catalog_reports import CAST_CATEGORIES
from martwright.plans.movies.mart import filter_titles_with_crew
from martwright.plans.movies.staging import read_staging_table
from martwright.sizes import estimate_task_count
from martwright.sources.storage import materialize, measured
from martwright.sources.tables import Tables, summary_table

FEATURE_COLUMNS = (
    "decades",
    "log_votes",
    "regions",
    "people",
    "log_episodes",
    "is_episode",
)
CATEGORICAL_FEATURES = (
    "type",
    "genre",
    "decade",
    "director",
    "writer",
    "cast",
    "region",
)

LOWEST_RATING, HIGHEST_RATING = 1.0, 10.0

# Smooth each target encoding as if the category had this many extra titles rated at the mean.
SMOOTHING_WEIGHT = 5


@dataclass(frozen=True)
class HoldoutMetrics:
    """Model and baseline RMSE on the holdout set; NaN if the set is empty."""

    titles: int
    model_rmse: float
    baseline_rmse: float


def title_factors(staging: Tables) -> DataFrame:
    """Return the rating and ``FEATURE_COLUMNS`` of each rated mart title with a four-digit year."""
    titles = (
        filter_titles_with_crew(staging)
        .filter(col("start_year").rlike(r"\A[0-9]{4}\z"))
        .join(read_staging_table(staging, "title_ratings"), "tconst")
        .select(
            "tconst",
            "average_rating",
            ((col("start_year").try_cast("int") - 2000) / 10).alias("decades"),
            log1p(greatest("num_votes", lit(0))).alias("log_votes"),
            col("title_type").eqNullSafe("tvEpisode").cast("int").alias("is_episode"),
        )
    )
    titles = materialize(titles, "fitted-titles")

    def count_distinct_per_title(df: DataFrame, name: str) -> DataFrame:
        """Materialize each count so no task holds the sorts and hash tables of several at once."""
        df = df.toDF("tconst", "value")
        matched_df = skew_aware_join(
            df, titles.select("tconst"), "tconst", tasks=estimate_task_count(df)
        )
        return materialize(
            matched_df.groupBy("tconst").agg(count_distinct("value").alias(name)), name
        )

    aliases = staging["title_akas"].filter(col("region_code") != MISSING)
    region_counts = count_distinct_per_title(
        aliases.select("title_id", "region_code"), "regions"
    )
    people_counts = count_distinct_per_title(
        staging["title_principals"].select("tconst", "nconst"), "people"
    )
    episodes_by_series = staging["title_episode"].groupBy(
        col("parent_tconst").alias("tconst")
    )
    return (
        titles.join(region_counts, "tconst", "left")
        .join(people_counts, "tconst", "left")
        .join(
            episodes_by_series.agg(log1p(count("*")).alias("log_episodes")),
            "tconst",
            "left",
        )
        .fillna(0, ["regions", "people", "log_episodes"])
        .select("average_rating", *FEATURE_COLUMNS)
    )


def fit_feature_weights(features: DataFrame) -> DataFrame:
    """Return the least-squares intercept and feature weights, which are null for empty input."""
    model = least_squares(features, FEATURE_COLUMNS, "average_rating")
    weights = {"intercept": model.intercept, **model.weights} if model else {}
    title_count = model.row_count if model else 0
    rows = [
        (term, weights.get(term), title_count)
        for term in ("intercept", *FEATURE_COLUMNS)
    ]
    schema = "factor string, weight double, title_count bigint"
    return summary_table(features.sparkSession, rows, schema)


def predict_ratings(
    titles: DataFrame, credits: DataFrame, aliases: DataFrame, is_holdout: Column
) -> tuple[DataFrame, HoldoutMetrics]:
    """Predict ratings for unrated and holdout titles, and evaluate on the holdout set.

    Each category, such as a genre or a director, gets a leave-one-out target encoding: how far its
    other training titles deviate from the global mean rating. A title's encodings are averaged per
    feature and used in a linear regression. Encodings stay in a DataFrame, so high-cardinality
    features such as people scale. Holdout ratings are masked before training to prevent leakage,
    and vote counts are not used.
    """
    known_rating = when(~is_holdout, col("average_rating")).alias("known_rating")
    attribute_columns = ["title_type", "genres", "start_year", "directors", "writers"]
    titles = titles.select("tconst", "average_rating", *attribute_columns, known_rating)
    titles = materialize(titles, "titles")
    global_mean = titles.agg(avg("known_rating")).first()[0]
    if global_mean is None:
        global_mean = (LOWEST_RATING + HIGHEST_RATING) / 2

    encodings = _target_encode_titles(
        _build_categorical_features(titles, credits, aliases), global_mean
    )
    ratings = titles.select("tconst", "average_rating", "known_rating")
    features = ratings.join(encodings, "tconst", "left").fillna(
        0.0, list(CATEGORICAL_FEATURES)
    )
    features = materialize(features, "title-effects")
    model = least_squares(
        features.filter("known_rating IS NOT NULL"),
        CATEGORICAL_FEATURES,
        "known_rating",
    )
    raw_prediction = model.predict() if model else lit(global_mean)
    predictions = features.filter("known_rating IS NULL").select(
        "tconst",
        col("average_rating").alias("actual_rating"),
        _clip_rating(raw_prediction).alias("predicted_rating"),
    )
    return predictions, _evaluate_holdout(predictions, global_mean)


def _title_feature_map() -> Column:
    """Build a map column from each categorical feature on the title row to its array of values."""
    feature_values = {
        "type": array("title_type"),
        "genre": split_list(col("genres")),
        "decade": array(floor(col("start_year") / 10).cast("string")),
        "director": split_list(col("directors")),
        "writer": split_list(col("writers")),
    }
    return map_from_arrays(lit(list(feature_values)), array(*feature_values.values()))


def _build_categorical_features(
    titles: DataFrame, credits: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return the distinct ``(tconst, kind, trait)`` rows with each title's ``known_rating``.

    ``trait`` is a 64-bit hash of the feature name and value, a much faster join key than a string.
    """
    title_features = titles.select(
        "tconst", "known_rating", explode(_title_feature_map()).alias("kind", "values")
    )
    title_features = title_features.withColumn(
        "value", explode(array_distinct("values"))
    ).drop("values")
    related_tables = {
        "cast": credits.filter(col("category").isin(*CAST_CATEGORIES)).select(
            "tconst", "nconst"
        ),
        "region": aliases.select("title_id", "region_code"),
    }
    related_tables = {
        feature: df.toDF("tconst", "value") for feature, df in related_tables.items()
    }
    ratings = titles.select("tconst", "known_rating")
    related_features = skew_aware_join(
        union_labelled(related_tables, "kind"), ratings, "tconst"
    ).distinct()
    features = union_all([title_features, related_features]).filter(
        col("value") != MISSING
    )
    hashed_features = features.withColumn("trait", xxhash64("kind", "value")).drop(
        "value"
    )
    return materialize(hashed_features, "traits")


def _target_encode_titles(features: DataFrame, global_mean: float) -> DataFrame:
    """Compute smoothed leave-one-out target encodings, averaged per title and feature."""
    residual = col("known_rating") - global_mean
    category_totals = (
        features.filter(residual.isNotNull())
        .groupBy("trait")
        .agg(F.sum(residual).alias("lift_sum"), count("*").alias("rated"))
    )
    leave_one_out_count = col("rated") - residual.isNotNull().cast("int")
    encoding = zeroifnull(
        (col("lift_sum") - zeroifnull(residual))
        / (leave_one_out_count + SMOOTHING_WEIGHT)
    )

    def mean_encoding(feature: str) -> Column:
        return avg(when(col("kind") == feature, col("effect"))).alias(feature)

    return (
        skew_aware_join(
            features, measured(category_totals, "trait-totals"), "trait", "left"
        )
        .select("tconst", "kind", encoding.alias("effect"))
        .groupBy("tconst")
        .agg(*map(mean_encoding, CATEGORICAL_FEATURES))
    )


def _clip_rating(rating: Column) -> Column:
    return least(greatest(rating, lit(LOWEST_RATING)), lit(HIGHEST_RATING))


def _evaluate_holdout(predictions: DataFrame, global_mean: float) -> HoldoutMetrics:
    actual = col("actual_rating")

    def rmse(predicted: Column) -> Column:
        return coalesce(sqrt(avg((predicted - actual) ** 2)), lit(math.nan))

    metrics = predictions.agg(
        count(actual), rmse(col("predicted_rating")), rmse(lit(global_mean))
    )
    return HoldoutMetrics(*metrics.first())
