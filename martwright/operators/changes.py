"""Bulk ``INSERT``, ``UPDATE`` and ``DELETE`` on stored tables. Each returns the affected row count.

An insert only appends files. An update or delete rewrites the table in one pass, and readers see
the old rows until the rewrite completes.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, lit, when

from martwright.concurrency import run_for_each, run_concurrently
from martwright.operators.integrity import ForeignKey
from martwright.operators.joins import skew_aware_join
from martwright.sources.storage import materialize
from martwright.sources.tables import conform_to_schema
from martwright.sources.warehouse import Layer


def insert_rows(
    layer: Layer,
    table: str,
    df: DataFrame,
    defaults: Mapping[str, Column] | None = None,
) -> int:
    """Append rows, filling any missing columns with their default or null."""
    missing_defaults = {
        name: value
        for name, value in (defaults or {}).items()
        if name not in df.columns
    }
    observed_df, observation = _observe_count(
        df.withColumns(missing_defaults), lit(True)
    )
    layer.append(table, observed_df)
    return observation.get["rows"]


def update_rows(
    layer: Layer, table: str, condition: Column, assignments: Mapping[str, Column]
) -> int:
    """Update the rows matching the condition. All expressions are evaluated on the original row."""
    target_df = layer[table]
    observed_df, observation = _observe_count(target_df, condition)
    updates = {
        name: when(condition, value).otherwise(col(name))
        for name, value in assignments.items()
    }
    layer.rewrite(
        table, conform_to_schema(observed_df.withColumns(updates), target_df.schema)
    )
    return observation.get["rows"]


def delete_rows(layer: Layer, table: str, condition: Column) -> int:
    """Delete the rows where the condition is true. Rows where it is null are retained."""
    target_df = layer[table]
    return _overwrite_and_count_deleted(
        layer, table, target_df, target_df.filter(~condition.eqNullSafe(True))
    )


def delete_keys(layer: Layer, table: str, keys: DataFrame) -> int:
    """Delete the rows that match ``keys`` on all its columns. ``keys`` may be arbitrarily large."""
    target_df = layer[table]
    remaining_df = skew_aware_join(
        target_df, keys.distinct(), keys.columns, "left_anti"
    )
    return _overwrite_and_count_deleted(layer, table, target_df, remaining_df)


def delete_with_children(
    layer: Layer, table: str, keys: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> dict[str, int]:
    """Delete the rows matching the single-column ``keys``, cascading to referencing child rows.

    Child rows are deleted first, so an interruption leaves no orphans and a rerun finishes the job.
    """
    if len({foreign_key.child for foreign_key in foreign_keys}) < len(foreign_keys):
        raise ValueError("Each child table may be named only once")
    keys = materialize(keys, "deleted-keys")
    fk_columns = {foreign_key.child: foreign_key.column for foreign_key in foreign_keys}
    deleted_counts = run_for_each(
        layer.spark,
        fk_columns,
        lambda child: delete_keys(layer, child, keys.toDF(fk_columns[child])),
    )
    return {table: delete_keys(layer, table, keys), **deleted_counts}


def drop_columns(layer: Layer, table: str, *columns: str) -> None:
    """Rewrite a table without the given columns."""
    target_df = layer[table]
    if unknown_columns := set(columns) - set(target_df.columns):
        raise ValueError(f"Table {table} has no columns {sorted(unknown_columns)}")
    layer.replace(table, target_df.drop(*columns))


def _overwrite_and_count_deleted(
    layer: Layer, table: str, target_df: DataFrame, remaining_df: DataFrame
) -> int:
    """Write the remaining rows and return the number deleted, based on the files' row counts."""
    original_count, rewritten_df = run_concurrently(
        layer.spark, target_df.count, lambda: layer.rewrite(table, remaining_df)
    )
    return original_count - rewritten_df.count()


def _observe_count(df: DataFrame, condition: Column) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return df.observe(observation, count_if(condition).alias("rows")), observation
