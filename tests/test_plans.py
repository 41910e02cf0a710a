"""Tests for predicate pushdown, column pruning and detection of unscalable operators."""

import re

import pytest
from pyspark.sql.functions import udf

from martwright.plans.catalog import QUERIES
from tests.support.plans import physical_plan, find_unscalable_operators
from tests.support.sessions import configured

FULL_SCAN_METADATA_CONF = {"spark.sql.maxMetadataStringLength": "10000"}


def get_scan_metadata(spark, data_dir: str, query_name: str, metadata_key: str) -> str:
    with configured(spark, FULL_SCAN_METADATA_CONF):
        plan = physical_plan(QUERIES[query_name](spark, data_dir))
    return "\n".join(re.findall(rf"{metadata_key}: (.*)", plan))


@pytest.mark.parametrize(
    "query, pushed",
    [
        ("products_modified_since", "GreaterThanOrEqual(last_modified_t,1601856000)"),
        ("products_by_place_and_store", "EqualTo(stores,Halvrek Foods)"),
        (
            "products_incomplete",
            "Or(Or(IsNull(code),IsNull(product_name)),IsNull(brands))",
        ),
        ("first_products_of_brands", "In(brands"),
        ("top_rated_shorts", "EqualTo(title_type,short)"),
        ("regional_credits", "EqualTo(region_code,FR)"),
        ("author_top_app_reviews", "EqualTo(author,Quillo Vantry Goods)"),
        ("graph_host_cheapest_listings", "EqualTo(edge_type,HOSTS)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, awkward_dir, query, pushed):
    assert pushed in get_scan_metadata(spark, awkward_dir, query, "PushedFilters")


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize(
    "query, needless",
    [
        ("actor_filmography", "character_names"),
        ("longest_series", "primary_title"),
        ("rating_by_adult_flag", "directors"),
        ("regions_by_votes", "alias_types"),
        ("paid_plan_features", "description"),
        ("graph_top_amenities", "price"),
    ],
)
def test_salted_and_shuffle_joins_prune_unused_columns(
    spark, awkward_dir, query, needless
):
    read_schema = get_scan_metadata(spark, awkward_dir, query, "ReadSchema")
    assert read_schema and needless not in read_schema


def test_detects_each_unscalable_operator(spark):
    df = spark.range(9, numPartitions=3)
    examples = {
        "a cross join": df.crossJoin(df),
        "row-at-a-time Python": df.select(udf(str, useArrow=False)("id")),
        "a sort or window in one task": df.selectExpr(
            "row_number() OVER (ORDER BY -id)"
        ),
        "a merge into one task": df.coalesce(1),
    }
    for operator, example_df in examples.items():
        assert find_unscalable_operators(example_df) == [operator]
