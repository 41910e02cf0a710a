"""Exact top-k joins and co-occurrence counts that avoid join explosion on hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from martwright.operators.joins import skew_aware_join
from martwright.operators.ranking import first_per_group, nulls_last, deduplicate_by_key
from martwright.sizes import shuffle_partitions
from martwright.sources.storage import materialize

# Up to this group size, generating all pairs has a small constant cost per member.
SMALL_GROUP = 32
# Larger groups are split into blocks of this many members for pairing, one block per task.
BLOCK_SIZE = 1000


def first_matches(
    left: DataFrame, right: DataFrame, on: str, order: Sequence[str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of a many-to-many join, by ``order`` ascending with nulls last.

    The join key must precede any other column of ``right`` in ``order``. Then only the ``k`` keys
    with the earliest left rows are needed, and only the first ``k`` rows per key on each side. At
    most ``k * k`` pairs are generated, regardless of skew.
    """
    left_order = [column for column in order if column in left.columns]
    right_order = [column for column in order if column in right.columns]
    if right_order[:1] != [on]:
        raise ValueError(
            f"The order must reach {on} before any other column of the right side"
        )

    sort_prefix = left_order[: left_order.index(on) + 1]
    top_keys = broadcast(
        deduplicate_by_key(left.select(*sort_prefix), [on])
        .join(right.select(on).distinct(), on)
        .orderBy(*nulls_last(*sort_prefix))
        .limit(k)
        .select(on)
    )
    top_left = (
        left.join(top_keys, on, "left_semi").orderBy(*nulls_last(*left_order)).limit(k)
    )
    top_right = right.join(top_keys, on, "left_semi")
    top_right = first_per_group(top_right, [on], nulls_last(*right_order), k)
    return top_right.join(broadcast(top_left), on).orderBy(*nulls_last(*order)).limit(k)


def first_pairs_within_groups(
    members: DataFrame, group: str, key: str, k: int
) -> DataFrame:
    """Return the first ``k`` ordered pairs of distinct group members, by unique ``key`` descending.

    Each row has the first member's columns and the second's key as ``partner``, which breaks ties
    in ascending order. Only the ``k`` groups with the largest keys can contribute, and only the
    ``k + 1`` smallest keys in each can be partners. Rows with a null group are excluded.
    """
    top_groups = (
        members.filter(col(group).isNotNull())
        .groupBy(group)
        .agg(count("*").alias("size"), F.max(key).alias("greatest"))
        .filter(col("size") > 1)
        .orderBy(desc("greatest"))
        .limit(k)
    )
    candidates = members.join(broadcast(top_groups.select(group)), group, "left_semi")
    top_members = candidates.orderBy(desc(key)).limit(k)
    partners = candidates.select(group, col(key).alias("partner"))
    return (
        first_per_group(partners, [group], ["partner"], k + 1)
        .join(broadcast(top_members), group)
        .filter(col(key) != col("partner"))
        .orderBy(desc(key), "partner")
        .limit(k)
    )


def find_cooccurring_pairs(
    memberships: DataFrame,
    group: str,
    member: str,
    size_threshold: int = SMALL_GROUP,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ordered member pairs sharing two or more groups: ``first``, ``second``, ``shared``.

    Groups are classified by distinct member count. Small groups are paired from their collected
    members. Large groups use prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): the
    smaller of two shared groups is neither member's largest, so each member's largest group
    (``sat_out``) can be skipped without losing a pair. A very large group therefore pairs only
    members that also belong to a larger one. The one shared group that a pair may have skipped is
    checked afterwards. Intermediate results are materialized only for groups with many rows.
    """
    df = memberships.select(
        col(group).alias("grp"), col(member).alias("member")
    ).dropna()
    small_groups, large_groups = _split_by_size(df, size_threshold)
    largest = large_groups.groupBy("member").agg(
        F.max(struct("size", "grp")).alias("sat_out")
    )
    largest = materialize(largest, "largest-groups")
    small_groups = skew_aware_join(small_groups, largest, "member", "left", profile=df)
    prefixes = skew_aware_join(large_groups, largest, "member").filter(
        "grp != sat_out.grp"
    )
    cooccurrences = _pair_small_groups(small_groups).union(
        _pair_large_groups(prefixes, block_size)
    )

    # Of the two skipped groups, only the smaller can contain both members. A member with no
    # skipped group belongs to no large group, so no co-occurrence was missed.
    first = col("one.member").alias("first")
    second = col("other.member").alias("second")
    skip_a = col("one.sat_out")
    skip_b = col("other.sat_out")
    unchecked_group = when(skip_a < skip_b, skip_a["grp"]).when(
        skip_a >= skip_b, skip_b["grp"]
    )
    candidates = (
        cooccurrences.filter(first < second)
        .groupBy(
            first,
            second,
            unchecked_group.alias("grp"),
            (skip_a < skip_b).alias("first_is_in"),
        )
        .agg(count("*").alias("paired"))
        .filter((col("paired") > 1) | col("grp").isNotNull())
        .withColumn("member", expr("if(first_is_in, second, first)"))
    )
    membership_lookup = large_groups.select("grp", "member", lit(1).alias("missed"))
    checked = candidates.join(membership_lookup, ["grp", "member"], "left")
    pairs = checked.withColumn("shared", col("paired") + zeroifnull("missed"))
    reversed_pair = struct(col("second").alias("first"), col("first").alias("second"))
    both_orders = inline(array(struct("first", "second"), reversed_pair))
    return pairs.filter(col("shared") > 1).select(both_orders, "shared")


def _split_by_size(df: DataFrame, size_threshold: int) -> tuple[DataFrame, DataFrame]:
    """Split into small-group rows and deduplicated large-group rows with their group ``size``."""
    large_candidates = materialize(
        _group_sizes(df).filter(col("size") > size_threshold).select("grp"), "groups"
    )
    memberships = skew_aware_join(df, large_candidates, "grp", "left_semi").distinct()
    with_sizes = materialize(
        memberships.join(_group_sizes(memberships), "grp"), "memberships"
    )
    is_large = col("size") > size_threshold
    small_groups = skew_aware_join(df, large_candidates, "grp", "left_anti")
    return small_groups.unionByName(
        with_sizes.filter(~is_large).drop("size")
    ), with_sizes.filter(is_large)


def _group_sizes(df: DataFrame) -> DataFrame:
    # Grouping by a struct forces a new shuffle before a join, so Spark can split skewed partitions.
    counts = df.groupBy(struct("grp").alias("key")).agg(count("*").alias("size"))
    return counts.select("key.grp", "size")


def _pair_small_groups(df: DataFrame) -> DataFrame:
    """Generate all (``one``, ``other``) member pairs within each small group."""
    member_set = collect_set(struct("member", "sat_out")).alias("roster")
    grouped = _repartition_for_pairing(df, "grp").groupBy("grp").agg(member_set)
    exploded = grouped.withColumn("one", explode("roster"))
    return exploded.select("one", explode("roster").alias("other"))


def _pair_large_groups(df: DataFrame, block_size: int) -> DataFrame:
    """Self-join each large group into (``one``, ``other``) pairs, one right-side block per task."""

    def build_join_side(name: str, block: Column) -> DataFrame:
        return df.select(
            "grp", block.alias("block"), struct("member", "sat_out").alias(name)
        )

    num_blocks = ceil(col("size") / block_size)
    left = build_join_side("one", explode(sequence(lit(0), num_blocks - 1)))
    right = build_join_side("other", pmod(xxhash64("member"), num_blocks))
    return (
        _repartition_for_pairing(left, "grp", "block")
        .join(right, ["grp", "block"])
        .select("one", "other")
    )


def _repartition_for_pairing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before pairing multiplies the rows. An explicit count prevents AQE coalescing."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)
