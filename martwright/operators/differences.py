"""Change detection between two snapshots of a keyed table, such as before and after a load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Diff two snapshots on a unique, non-null key, returning ``change`` and ``changed_columns``.

    The change is ``added``, ``removed`` or ``updated``. Only updates list their changed columns,
    comma-separated in schema order. Comparisons are null-safe.
    """
    columns = before.drop(key).columns

    def pack_columns(df: DataFrame, alias: str) -> DataFrame:
        return df.select(key, struct(*columns).alias(alias))

    old, new = col("_old"), col("_new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("updated")
    )
    column_diffs = (
        when(~old[column].eqNullSafe(new[column]), column) for column in columns
    )
    changed_columns = when(
        old.isNotNull() & new.isNotNull(), concat_ws(",", *column_diffs)
    )
    return (
        pack_columns(before, "_old")
        .join(pack_columns(after, "_new"), key, "full")
        .filter(~old.eqNullSafe(new))
        .select(
            key, change_type.alias("change"), changed_columns.alias("changed_columns")
        )
    )
