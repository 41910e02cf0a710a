"""Tests for key constraint checks, orphan removal and column profiling."""

import pytest

from martwright.functions.text import MISSING
from martwright.operators import profiling
from martwright.operators.integrity import (
    ForeignKey,
    IntegrityError,
    check_constraints,
    find_dangling_references,
    drop_orphans,
    find_duplicate_keys,
    check_key_uniqueness,
    mark_orphans,
    topological_batches,
    require_integrity,
)
from martwright.sources.storage import materialize
from tests.support.compare import assert_rows

OWNER_FOREIGN_KEY = ForeignKey(
    "pet_owner", "pets", "owner", "people", "id", parent_is_unique=False
)


@pytest.fixture
def tables(spark):
    pets = [(1, "Rex"), (9, "Tom"), (9, "Tom"), (None, "Ava"), (None, None)]
    return {
        "people": spark.createDataFrame([(1,), (1,), (2,), (None,)], "id int"),
        "pets": spark.createDataFrame(pets, "owner int, name string"),
    }


def test_primary_key_checks_treat_nulls_as_equal(tables):
    assert_rows(find_duplicate_keys(tables["pets"], ["owner"]), [(9, 2), (None, 2)])
    assert_rows(
        check_key_uniqueness(tables, {"pets": ["owner", "name"]}),
        [("pets", 5, 4, False)],
    )


def test_null_foreign_key_is_an_orphan_but_not_a_constraint_violation(tables):
    expected_orphans = [("pet_owner", "9", 2), ("pet_owner", None, 2)]
    assert_rows(find_dangling_references(tables, [OWNER_FOREIGN_KEY]), expected_orphans)
    assert_rows(
        check_constraints(tables, [OWNER_FOREIGN_KEY]),
        [("pet_owner", 5, 2, 2, 1, False)],
    )


def test_drop_orphans_restores_integrity_without_duplicating_rows(tables):
    valid_df = drop_orphans(tables["pets"], tables, [OWNER_FOREIGN_KEY])
    assert_rows(valid_df, [(1, "Rex")])
    require_integrity(
        tables | {"pets": valid_df}, {"pets": ["name"]}, [OWNER_FOREIGN_KEY]
    )


@pytest.mark.usefixtures("without_broadcast")
def test_mark_orphans_joins_missing_keys_instead_of_rescanning_earlier_parent(
    spark, tables
):
    people = materialize(tables["people"], "people")
    parents = {
        "people": people,
        "names": spark.createDataFrame([("Rex",), ("Tom",)], ["name"]),
    }
    rows = [
        (1, "Rex", False),
        (1, "Ava", True),
        (9, "Tom", True),
        (None, "Tom", True),
    ] * 2
    pets = spark.createDataFrame([row[:2] for row in rows], "owner int, name string")
    name_foreign_key = ForeignKey("pet_name", "pets", "name", "names", "name")
    marked_df = mark_orphans(pets, parents, [OWNER_FOREIGN_KEY, name_foreign_key])
    assert_rows(marked_df, rows)
    assert set(marked_df.inputFiles()).isdisjoint(people.inputFiles())


def test_all_key_violations_are_reported_in_one_error(tables):
    message = "2 missing keys of pet_owner; 1 repeated keys in people"
    with pytest.raises(IntegrityError, match=message):
        require_integrity(tables, {"people": ["id"]}, [OWNER_FOREIGN_KEY])


def test_topological_batches_order_parents_before_children():
    foreign_keys = [
        OWNER_FOREIGN_KEY,
        ForeignKey("toy_pet", "toys", "pet", "pets", "name"),
    ]
    batches = list(
        topological_batches(["toys", "pets", "people", "shops"], foreign_keys)
    )
    assert [set(batch) for batch in batches] == [
        {"people", "shops"},
        {"pets"},
        {"toys"},
    ]
    assert list(topological_batches(["toys"], foreign_keys)) == [["toys"]]
    assert list(topological_batches([], foreign_keys)) == []


def test_profiles_count_code_points_and_include_empty_tables(spark):
    values = [("\U0001f3ac!", -10), (MISSING, -10), (None, None)]
    df = spark.createDataFrame(values, "label string, n bigint")
    metrics = [
        "data_type",
        "row_count",
        "null_count",
        "missing_count",
        "distinct_count",
    ]
    metrics += ["printed_length", "text_length", "value_sum"]
    profile = profiling.profile_columns(
        {"full": df, "empty": df.select("label").limit(0)},
        **{name: getattr(profiling, name) for name in metrics},
    )
    expected = [
        ("full", "label", "string", 3, 1, 1, 2, 4, 4, None),
        ("full", "n", "bigint", 3, 1, 0, 1, 6, None, -20.0),
        ("empty", "label", "string", 0, 0, 0, 0, 0, 0, None),
    ]
    assert_rows(profile, expected)


def test_key_cardinality_estimates_are_within_two_percent(spark):
    df = spark.range(500_000).selectExpr("id % 200000 AS a", "nullif(id % 3, 0) AS b")
    estimates = profiling.estimate_keys(
        df, {"a": ["a"], "b": ["b"], "both": ["a", "b"]}
    )
    actual = {row.key_name: row.approx_distinct for row in estimates.collect()}
    assert actual == pytest.approx({"a": 200_000, "b": 3, "both": 500_000}, rel=0.02)
