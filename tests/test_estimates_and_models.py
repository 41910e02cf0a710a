"""Tests for approximate queries and fitted models against exact results and held-out ratings."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from martwright.operators.regression import correlate_across_join, least_squares
from martwright.plans.catalog import expected_sql
from martwright.plans.movies import queries
from martwright.plans.movies.mart import consolidate_titles
from martwright.plans.movies.rating_models import predict_ratings
from martwright.plans.movies.staging import ParquetInputs
from tests.support.compare import assert_rows, run_sql


def test_approx_key_counts_are_within_three_percent(spark, data_dir):
    _, exact = run_sql(
        expected_sql(queries.approx_key_counts, "exact_key_counts"), data_dir
    )
    expected = [
        (name, row_count, pytest.approx(key_count, rel=0.03, abs=2))
        for name, row_count, key_count in exact
    ]
    assert sorted(queries.approx_key_counts(spark, data_dir).collect()) == sorted(
        expected
    )


def test_approx_people_per_region_is_within_five_percent(spark, data_dir):
    query = queries.approx_people_per_region
    _, exact = run_sql(expected_sql(query, "exact_people_per_region"), data_dir)
    assert dict(query(spark, data_dir).collect()) == pytest.approx(
        dict(exact), rel=0.05, abs=2
    )


def test_feature_weights_match_numpy_least_squares(spark, data_dir):
    query = queries.rating_factor_weights
    (_, *features), rows = run_sql(expected_sql(query, "title_factors"), data_dir)
    weights = [None] * (len(features) + 1)
    if rows:
        design_matrix = np.array([(1, *row[1:]) for row in rows], dtype=float)
        weights = np.linalg.lstsq(design_matrix, [row[0] for row in rows], rcond=None)[
            0
        ].tolist()
    expected = [(*pair, len(rows)) for pair in zip(["intercept", *features], weights)]
    assert_rows(query(spark, data_dir), expected)


def test_collinear_and_constant_features_still_fit_exactly(spark):
    columns = [
        "id AS x",
        "id * 2 AS twice",
        "7 AS flat",
        "0 AS zero",
        "double(3 + id * 0.5) AS y",
    ]
    df = spark.range(50).selectExpr(*columns)
    model = least_squares(df, ["x", "twice", "flat", "zero"], "y")
    assert_rows(df.select("x", model.predict()), df.select("x", "y").collect())


@pytest.mark.parametrize(
    "xs, ys, coefficient",
    [
        ([1.0], [2.0], None),
        ([1.0, 2.0, 3.0], [6.1, 6.1, 6.1], None),
        ([0.7, 0.7, 0.7], [1.0, 2.0, 3.0], None),
        ([1.0, 2.0], [6.2, 6.1], -1.0),
        ([1e12, 1e12 + 1, 1e12 + 2], [1.0, 3.0, 2.0], 0.5),
    ],
)
def test_correlation_edge_cases(spark, xs, ys, coefficient):
    left = spark.createDataFrame(list(enumerate(xs)), "key int, x double")
    right = spark.createDataFrame(list(enumerate(ys)), "key int, y double")
    assert_rows(
        correlate_across_join(left, "x", right, ["y"], "key"), [(len(xs), coefficient)]
    )


def read_mart_ratings(data_dir) -> dict[str, float | None]:
    columns, rows = run_sql(expected_sql(queries.mart_titles), data_dir)
    return {row[0]: row[columns.index("average_rating")] for row in rows}


def test_every_unrated_or_held_out_title_gets_a_valid_prediction(spark, data_dir):
    predictions = queries.rating_prediction(spark, data_dir)
    titles = read_mart_ratings(data_dir).items()
    expected = [
        (title, rating)
        for title, rating in titles
        if rating is None or title[-1] in "05"
    ]
    valid_df = predictions.filter(col("predicted_rating").between(1, 10))
    assert_rows(valid_df.select("tconst", "actual_rating"), expected)


def test_model_outperforms_mean_baseline_on_held_out_titles(spark, sample_dir, caplog):
    with caplog.at_level("INFO", "martwright"):
        predictions = queries.rating_prediction(spark, sample_dir).dropna().collect()
    titles = read_mart_ratings(sample_dir).items()
    train_mean = np.mean(
        [rating for title, rating in titles if rating and title[-1] not in "05"]
    )
    actual, predicted = np.array([row[1:] for row in predictions]).T
    model_rmse, baseline_rmse = (
        np.sqrt(np.mean((actual - estimate) ** 2))
        for estimate in (predicted, train_mean)
    )
    assert model_rmse <= 0.85 * baseline_rmse
    assert (
        f"{len(actual)} held-out titles: {model_rmse:.4f}, against {baseline_rmse:.4f}"
        in caplog.text
    )


@pytest.mark.usefixtures("without_broadcast")
def test_held_out_ratings_do_not_leak_into_predictions(spark, awkward_dir):
    raw = ParquetInputs(spark, awkward_dir)
    is_held_out = col("tconst").endswith("0")

    def get_predictions(titles):
        predictions, _ = predict_ratings(
            titles, raw["title_principals"], raw["title_akas"], is_held_out
        )
        return predictions.drop("actual_rating")

    titles = consolidate_titles(raw)
    rating_columns = ("average_rating", "num_votes")
    overrides = {
        name: when(is_held_out, 1).otherwise(col(name)) for name in rating_columns
    }
    assert_rows(
        get_predictions(titles.withColumns(overrides)),
        get_predictions(titles).collect(),
    )
