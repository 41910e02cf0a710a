"""Normalize a comma-separated or free-text column into a dimension table and a link table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, count, explode, lit, struct

from martwright.functions.keys import hash_key, random_key
from martwright.functions.text import MISSING, split_list, normalize_name
from martwright.operators.joins import skew_aware_join
from martwright.sources.storage import materialize


def explode_list(
    df: DataFrame,
    list_column: str,
    item_column: str,
    parent_key: str,
    clean: bool = False,
) -> DataFrame:
    """Explode a list into one ``(item_column, parent_key)`` row per item. A null list yields none.

    If ``clean`` is set, drop empty items, duplicates and the ``MISSING`` placeholder.
    """
    items = split_list(col(list_column))
    if clean:
        items = array_except(items, lit(["", MISSING]))
    return df.select(explode(items).alias(item_column), parent_key)


def build_dimension(
    links: DataFrame, value_column: str, key_column: str, deterministic: bool = True
) -> DataFrame:
    """Return the distinct values with surrogate keys: SHA-1 if deterministic, else a new UUID."""
    surrogate_key = hash_key(col(value_column)) if deterministic else random_key()
    return (
        links.select(value_column)
        .distinct()
        .select(surrogate_key.alias(key_column), value_column)
    )


def rekey_links(
    links: DataFrame, dimension: DataFrame, value_column: str, key_column: str
) -> DataFrame:
    """Replace the link table's value column with the dimension's surrogate key."""
    joined_df = skew_aware_join(
        links, dimension.select(value_column, key_column), value_column
    )
    return joined_df.select(
        [key_column if column == value_column else column for column in links.columns]
    )


def canonical_spellings(links: DataFrame, value_column: str) -> DataFrame:
    """Map each non-blank ``spelling`` to its canonical form (``usual``) and its count (``uses``).

    Spellings that differ only in case, accents or whitespace are grouped together. The most
    frequent one is canonical, with ties going to the first in sort order.
    """
    spelling_counts = links.groupBy(col(value_column).alias("spelling")).agg(
        count("*").alias("uses")
    )
    normalized_df = materialize(
        spelling_counts.withColumn("name", normalize_name(col("spelling"))), "spellings"
    )
    most_frequent = F.min(struct(-col("uses"), "spelling"))["spelling"].alias("usual")
    canonical_df = normalized_df.groupBy("name").agg(most_frequent)
    return skew_aware_join(normalized_df, canonical_df, "name").select(
        "spelling", "usual", "uses"
    )
