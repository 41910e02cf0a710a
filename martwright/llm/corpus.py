"""Input handling shared by all operators: ids, text, labels and deterministic sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", by: str = "text"
) -> DataFrame:
    """Drop null keys and deduplicate on ``key``, keeping the row with the greatest ``by`` value.

    If ``by`` is absent or tied, the row with the greatest JSON representation is kept. A job over
    the key column checks for duplicates first, so full rows are not shuffled if there are none.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).agg(count("*").alias("copies")).filter("copies > 1").isEmpty():
        return df
    struct_df = df.select(struct("*").alias("row"))
    order_cols = [col("row")[by]] if by in df.columns else []
    max_row = max_by("row", struct(*order_cols, to_json("row")))
    return (
        struct_df.groupBy(col("row")[key]).agg(max_row.alias("kept")).select("kept.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` for each document, replacing null text with an empty string.

    Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest text.
    All other columns are dropped so that their names cannot collide with output columns.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint"), text.alias("text"))
    )


def select_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``(doc_id, label)`` for documents whose ``label_col`` is 0 or 1; conflicts yield 1."""
    valid_labels = labels.filter(col(label_col).cast("int").isin(0, 1))
    valid_labels = valid_labels.select(
        col("doc_id").cast("bigint"), col(label_col).cast("int").alias("label")
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    return deduplicated_labels.join(docs.select("doc_id"), "doc_id", "left_semi")


def broadcast_sample(labels: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a deterministic sample of up to ``max_rows`` rows to avoid shuffling the texts.

    A prefilter limits the sort to about ``2 * max_rows`` rows, regardless of the partition count.
    """
    random_value = deterministic_uniform(col("doc_id"), "sample")
    candidates = labels.filter(random_value * labels.count() < 2 * max_rows)
    return broadcast(candidates.orderBy(random_value, "doc_id").limit(max_rows))


def deterministic_uniform(key: Column, seed: Column | str) -> Column:
    """Return a uniform value in the open interval (0, 1) that depends only on the key and seed.

    Unlike ``rand()``, it is stable across repartitioning and task retries.
    """
    return (shiftrightunsigned(xxhash64(key, lit(seed)), 12) + 0.5) / 2.0**52
