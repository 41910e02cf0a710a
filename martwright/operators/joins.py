"""Skew-aware equi-joins for data where one join key, or null, has a large share of the rows.

Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle, and
never on the nullable side of an outer join. These joins salt hot keys explicitly, so they also work
when an input is an aggregate, another join or a bucketed table.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from martwright.sizes import (
    estimated_bytes,
    fits_broadcast,
    fits_single_task,
    is_small,
    shuffle_partitions,
    estimate_task_count,
)

SALT_COLUMN = "_shard"

_SALTABLE_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Target sample size per partition and minimum sampling fraction for hot key detection.
_SAMPLE_BYTES_PER_PARTITION = 8 * 1024
_MIN_SAMPLE_FRACTION = 1e-3
# Keys with fewer occurrences in the sample are treated as sampling noise.
_MIN_SAMPLE_OCCURRENCES = 5
# Every row is checked against the hot keys, so only this many of the most frequent are salted.
_MAX_HOT_KEYS = 10_000
# Salt buckets hash to arbitrary partitions, so each is kept well below the size of a partition.
_SALTS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """Join keys that would each fill more than half of an average shuffle partition.

    There are fewer than two per partition, and each gets salt buckets in proportion to its row
    count. Detecting them from a sample is safe: false positives and false negatives affect join
    performance but never the result.
    """

    key_schema: StructType
    hashes_by_shards: Mapping[int, list[int]]

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], tasks: int | None = None
    ) -> "HotKeys":
        """Detect hot keys in one Spark job, skipped if ``df`` is too small to overload a task."""
        keys_df = df.select(*keys)
        num_partitions = max(shuffle_partitions(df.sparkSession), tasks or 0)
        fractions = (
            {} if is_small(df) else _estimate_hot_key_fractions(keys_df, num_partitions)
        )
        hashes_by_shards = defaultdict(list)
        for key_hash, fraction in fractions.items():
            # Round up to a power of 8 so that each row is checked against only a few IN lists.
            num_salts = 8 ** math.ceil(
                math.log(fraction * num_partitions * _SALTS_PER_PARTITION, 8)
            )
            hashes_by_shards[num_salts].append(key_hash)
        return cls(keys_df.schema, dict(hashes_by_shards))

    def __bool__(self) -> bool:
        return bool(self.hashes_by_shards)

    @property
    def join_columns(self) -> list[str]:
        """The join keys followed by the salt column."""
        return [*self.key_schema.fieldNames(), SALT_COLUMN]

    def spread(self, df: DataFrame) -> DataFrame:
        """Distribute the rows of each hot key across its salt buckets. Other rows get salt 0."""
        # Adding the partition id spreads identical rows over as many tasks as read them.
        # Unlike rand(), the salt is deterministic across task retries.
        hashable_columns = (
            name for name, data_type in df.dtypes if "map<" not in data_type
        )
        salt = F.hash(*hashable_columns).cast("bigint") + spark_partition_id()
        return df.withColumn(SALT_COLUMN, pmod(salt, self._shards()).cast("int"))

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key to all its salt buckets. Other rows get salt 0."""
        return lookup.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._shards() - 1))
        )

    def join(
        self, df: DataFrame, lookup: DataFrame, how: str, tasks: int | None = None
    ) -> DataFrame:
        """Join the salted rows to the replicated lookup."""
        sides = self.spread(df), self.copy(lookup)
        return _repartition_and_join(*sides, self.join_columns, how, tasks).drop(
            SALT_COLUMN
        )

    def _shards(self) -> Column:
        key_hash = _key_hash(self.key_schema)
        counts = (
            when(key_hash.isin(hashes), n)
            for n, hashes in self.hashes_by_shards.items()
        )
        return coalesce(*counts, lit(1))


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    profile: DataFrame | None = None,
    tasks: int | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Compute ``df.join(lookup, on, how)`` without sending a hot key of ``df`` to a single task.

    Hot keys are salted unless one side is small enough to broadcast. If given, ``profile`` is
    sampled to detect them; it should be a cheaper DataFrame with a similar key distribution.
    A sort-merge join is used when a side is small on disk but has too many rows to broadcast.
    String keys must use Spark's default binary collation.

    If given, ``tasks`` sets the partition count of a shuffle join and of a later grouping by its
    keys. A ``bounded`` join derives that count from the row count and broadcasts at most one task's
    worth of data, so larger tables use more tasks rather than more memory per task.

    The result has the columns of ``df``, in order, then the remaining columns of ``lookup``.
    """
    if how not in _SALTABLE_JOIN_TYPES:
        raise ValueError(f"how must be one of {_SALTABLE_JOIN_TYPES}, not {how!r}")
    keys = _as_list(on)
    # In an outer or semi join, Spark can broadcast only the lookup side.
    build_side = min(lookup, df, key=estimated_bytes) if how == "inner" else lookup
    is_broadcast = fits_broadcast(build_side) and (
        not bounded or fits_single_task(build_side)
    )
    profile = df if profile is None else profile
    if bounded and not is_broadcast:
        tasks = estimate_task_count(profile, lookup)
    if is_small(build_side) and not is_broadcast:
        lookup = lookup.hint("merge")
    both_large = not (is_broadcast or is_small(df))
    hot_keys = both_large and HotKeys.find(profile, keys, tasks)
    if hot_keys:
        joined = hot_keys.join(df, lookup, how, tasks)
    else:
        joined = _repartition_and_join(
            df, lookup, keys, how, None if is_broadcast else tasks
        )
    left_columns = df.columns
    return joined.select(
        *left_columns, *(name for name in joined.columns if name not in left_columns)
    )


def join_optional_children(
    parents: DataFrame,
    children: DataFrame,
    on: str | Sequence[str],
    keep_orphans: bool = False,
) -> DataFrame:
    """Left join parents to their children, or use a full outer join if ``keep_orphans`` is set.

    In an outer join, Spark can neither broadcast the parents nor split a skewed child partition.
    When either is needed, matched rows and childless parents are computed separately and unioned.
    """
    keys = _as_list(on)
    how = "left" if keep_orphans else "inner"
    joined = parents.join(children, keys, "full" if keep_orphans else "left")
    if is_small(parents) and not is_small(children):
        matches = children.join(parents, keys, how)
    elif hot_keys := HotKeys.find(children, keys):
        matches = hot_keys.join(children, parents, how)
    else:
        return joined
    referenced_keys = prefilter_lookup(
        children.select(*keys), parents.select(*keys)
    ).distinct()
    childless = parents.join(referenced_keys, keys, "left_anti")
    return childless.unionByName(matches, allowMissingColumns=True).select(
        joined.columns
    )


def prefilter_lookup(lookup: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a large lookup to the keys in a materialized ``keys_df``, if ``keys_df`` is small.

    Spark cannot broadcast the preserved side of an outer join, however small, and would shuffle the
    entire lookup. After a broadcast semi join on the keys, only matching rows are shuffled.
    """
    if is_small(keys_df) and not fits_broadcast(lookup):
        return lookup.join(keys_df.distinct(), keys_df.columns, "left_semi")
    return lookup


def _repartition_and_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str, tasks: int | None
) -> DataFrame:
    if tasks:
        lookup = lookup.repartition(tasks, *keys)
        # Spark pushes a semi or anti join below a repartition of its left side, which would add a
        # second shuffle. The left side adopts the lookup's partitioning anyway.
        if how not in ("left_semi", "left_anti"):
            df = df.repartition(tasks, *keys)
    return df.join(lookup, keys, how)


def _estimate_hot_key_fractions(
    keys_df: DataFrame, num_partitions: int
) -> dict[int, float]:
    """Map the hash of each hot key to its fraction of the sampled rows."""
    target_fraction = (
        num_partitions * _SAMPLE_BYTES_PER_PARTITION / (estimated_bytes(keys_df) + 1)
    )
    sample = keys_df.sample(
        min(1.0, max(_MIN_SAMPLE_FRACTION, target_fraction)), seed=0
    )
    counts = sample.select(_key_hash(keys_df.schema).alias("key")).rollup("key").count()
    # The grand total of the rollup has a null key and sorts first.
    ranked = counts.filter(col("count") >= _MIN_SAMPLE_OCCURRENCES).orderBy(
        desc("count"), "key"
    )
    top_counts = ranked.take(1 + min(2 * num_partitions, _MAX_HOT_KEYS))
    fractions = {key: count / top_counts[0]["count"] for key, count in top_counts[1:]}
    return {
        key: fraction
        for key, fraction in fractions.items()
        if fraction * num_partitions > 0.5
    }


def _key_hash(key_schema: StructType) -> Column:
    # An int and a bigint of equal value hash differently, so cast both sides to the same types.
    fields = key_schema.toNullable()
    return xxhash64(*(col(field.name).try_cast(field.dataType) for field in fields))


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
