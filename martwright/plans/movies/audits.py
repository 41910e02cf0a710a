"""Data quality audits of the rows the movie mart build will drop and of the normalized tables."""

from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit

from martwright.functions.keys import key_as_json
from martwright.operators.integrity import find_dangling_references, find_duplicate_keys
from martwright.operators.joins import skew_aware_join
from martwright.operators.unions import union_labelled
from martwright.plans.movies import normalize
from martwright.plans.movies.mart import FOREIGN_KEYS, PRIMARY_KEYS, SOURCES, Mart
from martwright.sources.tables import Tables
from martwright.sources.text_log import read_text_shards
from martwright.sources.warehouse import Warehouse

# The audit reports each table under its source system name.
_SOURCE_TABLES = {**SOURCES, "films": "regional_films"}

# Maps each normalization run to its output layer.
_RUN_LAYERS = {"full": "normalized", "trial": "trial"}


def repeated_keys(staging: Tables) -> DataFrame:
    """Return the duplicate primary key values in the staged tables, as text and as JSON."""
    mart = Mart(staging)
    duplicates = {
        _SOURCE_TABLES[name]: _duplicate_key_report(mart.source(name), key)
        for name, key in PRIMARY_KEYS.items()
    }
    return union_labelled(duplicates, "table_name")


def find_orphan_keys(staging: Tables) -> DataFrame:
    """Return the orphaned values of each mart foreign key, checked independently on raw rows."""
    mart = Mart(staging)
    children = {fk.child: mart.source(fk.child) for fk in FOREIGN_KEYS}
    return find_dangling_references(
        {**mart.parents(FOREIGN_KEYS), **children}, FOREIGN_KEYS
    )


def find_duplicate_normalized_keys(normalized: Tables) -> DataFrame:
    """Return duplicate keys per normalized table, resolving ``genre_join`` genre ids to names."""
    duplicates = {
        name: _duplicate_key_report(normalized[name], key)
        for name, key in normalize.PRIMARY_KEYS.items()
    }
    genres = normalized["genre"].selectExpr("genre_id AS key_1", "genre")
    links = skew_aware_join(duplicates["genre_join"], genres, "key_1", "left")
    duplicates["genre_join"] = links.withColumn(
        "key_1", coalesce("genre", "key_1")
    ).drop("genre")
    return union_labelled(duplicates, "table_name").drop("key_json")


def reconcile_runs(warehouse: Warehouse, log_root: str) -> DataFrame:
    """Reconcile the full and trial runs against their logs and each other, per ``table_name``.

    ``log_differences`` counts records that differ between a run's log and its table, and
    ``trial_only_rows`` counts trial rows missing from the full run. Genres are compared by name.
    """

    def reconcile_table(name: str) -> DataFrame:
        datasets = {}
        for run, layer_name in _RUN_LAYERS.items():
            layer = warehouse.layer(layer_name)
            log_folder = join(log_root, layer_name)
            log_df = read_text_shards(
                warehouse.spark, log_folder, name, normalize.SCHEMAS[name]
            )
            for label, df in {
                f"{run}_rows": layer[name],
                f"{run}_log_lines": log_df,
            }.items():
                if name == "genre_join":
                    df = skew_aware_join(df, layer["genre"], "genre_id", "left").drop(
                        "genre_id"
                    )
                datasets[label] = df
        grouped = union_labelled(datasets, "copy").groupBy(
            datasets["full_rows"].columns
        )
        counts = grouped.agg(
            *(count_if(col("copy") == label).alias(label) for label in datasets)
        )
        metrics = {label: label for label in datasets} | {
            "log_differences": " + ".join(
                f"abs({run}_rows - {run}_log_lines)" for run in _RUN_LAYERS
            ),
            "trial_only_rows": "if(full_rows = 0, trial_rows, 0)",
        }
        sum_exprs = (
            f"coalesce(sum({expr}), 0) AS {metric}" for metric, expr in metrics.items()
        )
        return counts.selectExpr(*sum_exprs)

    tables = (name for name in normalize.PRIMARY_KEYS if name != "genre")
    return union_labelled(
        {name: reconcile_table(name) for name in tables}, "table_name"
    )


def _duplicate_key_report(df: DataFrame, key_cols: list[str]) -> DataFrame:
    second_key = col(key_cols[1]) if len(key_cols) > 1 else lit(None)
    return find_duplicate_keys(df, key_cols).select(
        col(key_cols[0]).cast("string").alias("key_1"),
        second_key.cast("string").alias("key_2"),
        "occurrences",
        key_as_json(key_cols).alias("key_json"),
    )
