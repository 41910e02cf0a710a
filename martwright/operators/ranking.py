"""Row selection: deduplication, top-N per group, sampling and above-average filtering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from martwright.functions.keys import hash_key
from martwright.operators.joins import skew_aware_join
from martwright.sources.storage import measured

Order = Sequence[Column | str]

# Compare means to this many decimal places to ignore floating-point error from summation order.
MEAN_DECIMALS = 9


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions for the columns, with nulls last."""
    return [asc_nulls_last(column) for column in columns]


def first_per_group(
    df: DataFrame, group: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group. Null keys form their own group.

    Spark also applies the limit before the shuffle, as long as ``n`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so skewed groups are reduced map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order: Order | None = None
) -> DataFrame:
    """Keep the first row per key by ``order``, which defaults to all non-key columns."""
    order = order or nulls_last(*(column for column in df.columns if column not in key))
    return first_per_group(df, key, order, 1) if order else df.distinct()


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """Return the row with the highest ``version`` per key. Rows with a null key are dropped."""
    return deduplicate_by_key(df.filter(col(key).isNotNull()), [key], [desc(version)])


def deterministic_sample(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return a reproducible sample: the ``n`` rows with the lowest SHA-1 of a unique string key."""
    return df.orderBy(hash_key(col(key))).limit(n)


def seeded_sample(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Return the first ``n`` rows in a random order determined only by the seed and unique key.

    Task retries therefore select the same rows, and removing rows never reorders the rest.
    """
    return df.orderBy(_random_sort_key(key, seed), key).limit(n)


def random_draws(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Sample ``n`` rows uniformly without replacement, numbered from 1 in ``draw_no``."""
    sortable_row = struct(
        _random_sort_key(key, seed).alias("luck"), struct(*df.columns).alias("row")
    )
    return (
        seeded_sample(df, key, n, seed)
        .agg(sort_array(collect_list(sortable_row)).alias("tickets"))
        .select(posexplode("tickets").alias("index", "ticket"))
        .select((col("index") + 1).cast("bigint").alias("draw_no"), "ticket.row.*")
    )


def above_group_mean(df: DataFrame, group: str, value: str) -> DataFrame:
    """Return rows whose value exceeds their group's mean, excluding null groups and values."""
    non_null_df = measured(df.filter(col(value).isNotNull()), "valued")
    means = measured(non_null_df.groupBy(group).agg(avg(value).alias("_mean")), "means")
    deviation = col(value) - col("_mean")
    return (
        skew_aware_join(non_null_df, means, group)
        .filter(deviation > 10.0**-MEAN_DECIMALS)
        .drop("_mean")
    )


def _random_sort_key(key: str, seed: int) -> Column:
    return xxhash64(lit(seed), key)
