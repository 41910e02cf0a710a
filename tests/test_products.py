"""Tests for inserting and removing product documents by ID."""

import pytest

from martwright.operators.integrity import IntegrityError
from martwright.plans.products import collection
from martwright.sources.tables import conform_to_schema
from tests.support.compare import assert_rows

EXISTING_PRODUCTS = [("01", "Oats"), ("02", None)]


def create_products_df(spark, rows):
    return spark.createDataFrame(rows, "product_id string, product_name string")


def select_product_names(layer):
    return layer[collection.TABLE].select("product_id", "product_name")


@pytest.fixture(autouse=True)
def stored(spark, layer):
    layer.create(
        collection.TABLE,
        conform_to_schema(
            create_products_df(spark, EXISTING_PRODUCTS), collection.SCHEMA
        ),
    )


def test_partial_documents_preserve_string_ids_and_empty_strings(spark, layer):
    assert (
        collection.insert_products(layer, create_products_df(spark, [("001", "")])) == 1
    )
    assert_rows(select_product_names(layer), [*EXISTING_PRODUCTS, ("001", "")])


@pytest.mark.parametrize("ids", [["03", "01"], ["03", "03"], ["03", None]])
def test_existing_duplicate_or_null_id_aborts_entire_insert(spark, layer, ids):
    with pytest.raises(IntegrityError):
        collection.insert_products(
            layer, create_products_df(spark, [(id_, "New") for id_ in ids])
        )
    assert_rows(select_product_names(layer), EXISTING_PRODUCTS)


def test_repeated_delete_does_not_rewrite_table(spark, layer):
    ids_df = create_products_df(
        spark, [("01", None), ("01", None), ("1", None), (None, None)]
    )
    assert collection.remove_products(layer, ids_df) == 1
    assert collection.remove_products(layer, ids_df) == 0
    assert_rows(select_product_names(layer), EXISTING_PRODUCTS[1:])
    assert len(layer.superseded_folders(collection.TABLE)) == 1
