"""Tests for inserts, updates and deletes on stored tables, including affected row counts."""

import pytest
from pyspark.sql.functions import col, lit

from martwright.operators import changes
from martwright.operators.differences import changed_rows
from martwright.operators.integrity import ForeignKey
from martwright.sources.warehouse import Buckets
from tests.support.compare import assert_rows

PLANS = [("a", 10.0, 1.0), ("b", 0.0, 2.0), ("c", None, 3.0)]


@pytest.fixture(
    autouse=True, params=[None, Buckets("id", 2)], ids=["plain", "bucketed"]
)
def plans(request, spark, layer):
    df = spark.createDataFrame(PLANS, "id string, price double, was double")
    layer.create("plans", df, request.param)


def test_insert_fills_omitted_columns_with_defaults_or_null(spark, layer):
    defaults = {"id": lit("unused"), "price": lit(1)}
    assert (
        changes.insert_rows(layer, "plans", spark.sql("SELECT 'd' AS id"), defaults)
        == 1
    )
    assert_rows(layer["plans"], [*PLANS, ("d", 1.0, None)])


def test_update_expressions_use_pre_update_values(layer):
    price = col("price")
    assert (
        changes.update_rows(
            layer, "plans", price > 5, {"price": price / 2, "was": price}
        )
        == 1
    )
    assert_rows(layer["plans"], [("a", 5.0, 10.0), *PLANS[1:]])


def test_delete_keeps_rows_whose_condition_is_null(layer):
    assert changes.delete_rows(layer, "plans", col("price") > 0) == 1
    assert_rows(layer["plans"], PLANS[1:])
    assert changes.delete_rows(layer, "plans", col("price") > 0) == 0


def test_delete_can_empty_a_table(layer):
    assert changes.delete_rows(layer, "plans", lit(True)) == 3
    assert_rows(layer["plans"], [])


def test_empty_insert_affects_zero_rows(layer):
    assert changes.insert_rows(layer, "plans", layer["plans"].limit(0)) == 0
    assert_rows(layer["plans"], PLANS)


def test_delete_keys_ignores_duplicate_and_unmatched_keys(spark, layer):
    keys_df = spark.createDataFrame([("a",), ("a",), ("z",), (None,)], "id string")
    assert changes.delete_keys(layer, "plans", keys_df) == 1
    assert_rows(layer["plans"], PLANS[1:])


def test_cascade_delete_removes_children_and_keeps_orphans(spark, layer):
    features = [("a",), ("a",), ("b",), ("z",), (None,)]
    layer.create("features", spark.createDataFrame(features, "plan string"))
    foreign_keys = [ForeignKey("feature_plan", "features", "plan", "plans", "id")]
    paid_plans_df = layer["plans"].filter("price > 0").select("id")
    deleted_counts = changes.delete_with_children(
        layer, "plans", paid_plans_df, foreign_keys
    )
    assert deleted_counts == {"plans": 1, "features": 2}
    assert_rows(layer["features"], features[2:])


def test_diff_reports_change_type_and_changed_columns(spark, layer):
    before_df = layer["plans"]
    assert_rows(changed_rows(before_df, before_df, "id"), [])
    changes.insert_rows(layer, "plans", spark.sql("SELECT 'd' AS id"))
    changes.update_rows(
        layer, "plans", col("id") == "c", {"was": lit(None), "price": lit(1)}
    )
    changes.delete_rows(layer, "plans", col("id") == "a")
    expected = [
        ("a", "removed", None),
        ("c", "updated", "price,was"),
        ("d", "added", None),
    ]
    assert_rows(changed_rows(before_df, layer["plans"], "id"), expected)


def test_drop_columns_removes_column_and_rejects_missing_column(layer):
    changes.drop_columns(layer, "plans", "was")
    assert_rows(layer["plans"], [plan[:2] for plan in PLANS])
    with pytest.raises(ValueError, match="was"):
        changes.drop_columns(layer, "plans", "was")
