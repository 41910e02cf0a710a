"""Primary and foreign key checks: report violations, handle orphan rows, and fail on bad data.

Files do not enforce constraints, so keys are declared as metadata and validated by these jobs.
Nulls in a primary key compare as equal. Every check uses partial aggregation before the shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from martwright.operators.joins import skew_aware_join
from martwright.operators.unions import union_all, union_labelled
from martwright.sizes import fits_broadcast
from martwright.sources.storage import materialize
from martwright.sources.tables import Tables

PrimaryKeys = Mapping[str, Sequence[str]]


class IntegrityError(Exception):
    """Raised when stored rows violate a primary or foreign key constraint."""


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``child.column`` to ``parent.parent_column``.

    Set ``parent_is_unique`` to False if the parent column has duplicates, so that it is
    deduplicated before the join. The results are the same either way.
    """

    name: str
    child: str
    column: str
    parent: str
    parent_column: str
    parent_is_unique: bool = True


def topological_batches(
    table_names: Iterable[str], foreign_keys: Sequence[ForeignKey]
) -> Iterator[list[str]]:
    """Yield batches of table names, each referencing only tables in earlier batches."""
    parents = {name: set() for name in table_names}
    for foreign_key in foreign_keys:
        if foreign_key.child in parents and foreign_key.parent in parents:
            parents[foreign_key.child].add(foreign_key.parent)
    sorter = TopologicalSorter(parents)
    sorter.prepare()
    while batch := sorter.get_ready():
        yield list(batch)
        sorter.done(*batch)


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate key values and their number of ``occurrences``."""
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )


def check_key_uniqueness(tables: Tables, keys: PrimaryKeys) -> DataFrame:
    """Return ``row_count``, exact ``distinct_keys`` and ``keys_unique`` per ``table_name``."""
    counts = {
        name: tables[name].agg(
            F.count("*").alias("row_count"),
            # Wrap the key in a struct so that keys containing nulls are counted too.
            count_distinct(struct(*key)).alias("distinct_keys"),
        )
        for name, key in keys.items()
    }
    keys_unique = col("row_count") == col("distinct_keys")
    return union_labelled(counts, "table_name").withColumn("keys_unique", keys_unique)


def find_dangling_references(
    tables: Tables, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count ``orphan_rows`` per ``relationship`` and ``missing_key``, including null keys."""
    return (
        _count_references(tables, foreign_keys)
        .filter(~col("found"))
        .selectExpr("relationship", "key AS missing_key", "uses AS orphan_rows")
    )


def check_constraints(tables: Tables, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Check whether each foreign key constraint holds. As in SQL, null keys are not violations.

    Returns one row per ``constraint_name`` with ``child_rows``, ``null_keys``, ``violations``, the
    number of distinct ``missing_keys``, and ``holds``.
    """
    counts = _count_references(tables, foreign_keys)
    names = explode(lit([foreign_key.name for foreign_key in foreign_keys]))
    # A placeholder row keeps a constraint in the result when its child table is empty.
    placeholders = counts.sparkSession.range(1, numPartitions=1).select(
        names.alias("relationship")
    )
    is_violation = col("key").isNotNull() & ~col("found")

    def count_child_rows(condition):
        return zeroifnull(F.sum(when(condition, col("uses"))))

    return (
        counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(col("relationship").alias("constraint_name"))
        .agg(
            count_child_rows(lit(True)).alias("child_rows"),
            count_child_rows(col("key").isNull()).alias("null_keys"),
            count_child_rows(is_violation).alias("violations"),
            count_if(is_violation).alias("missing_keys"),
        )
        .withColumn("holds", col("violations") == 0)
    )


def drop_orphans(
    df: DataFrame, parents: Tables, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Keep rows whose foreign keys all match a parent. Duplicate parents cause no fan-out."""
    valid_df = df
    for foreign_key in foreign_keys:
        parent_keys = _parent_keys(parents, foreign_key)
        valid_df = skew_aware_join(
            valid_df, parent_keys, foreign_key.column, "left_semi", profile=df
        )
    return valid_df


def mark_orphans(
    df: DataFrame, parents: Tables, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Add an ``is_orphan`` flag that is true for rows that :func:`drop_orphans` would drop.

    Full rows are joined to the last parent. For earlier parents too large to broadcast, only the
    distinct foreign key values are checked, which avoids shuffling the rows if few are missing.
    """
    flagged_df = df.withColumn("is_orphan", lit(False))
    for foreign_key in foreign_keys:
        column = foreign_key.column
        lookup = _parent_keys(parents, foreign_key)
        is_missing = isnull("_listed")
        if foreign_key != foreign_keys[-1] and not fits_broadcast(lookup):
            lookup = _find_missing_keys(df, lookup, column)
            is_missing = ~is_missing | isnull(column)
        lookup = lookup.withColumn("_listed", lit(True))
        flagged_df = skew_aware_join(flagged_df, lookup, column, "left", profile=df)
        flagged_df = flagged_df.withColumn(
            "is_orphan", col("is_orphan") | is_missing
        ).drop("_listed")
    return flagged_df


def require_integrity(
    tables: Tables,
    keys: PrimaryKeys | None = None,
    foreign_keys: Sequence[ForeignKey] = (),
) -> None:
    """Raise :class:`IntegrityError` on duplicate keys or dangling references. Runs as one query."""
    checks = [
        find_duplicate_keys(tables[name], key).select(
            lit(f"repeated keys in {name}").alias("fault")
        )
        for name, key in (keys or {}).items()
    ]
    if foreign_keys:
        message = concat(lit("missing keys of "), "relationship").alias("fault")
        checks.append(find_dangling_references(tables, foreign_keys).select(message))
    if checks and (violations := union_all(checks).groupBy("fault").count().collect()):
        raise IntegrityError(
            "; ".join(f"{count} {message}" for message, count in sorted(violations))
        )


def _parent_keys(parents: Tables, foreign_key: ForeignKey) -> DataFrame:
    keys_df = (
        parents[foreign_key.parent]
        .select(foreign_key.parent_column)
        .toDF(foreign_key.column)
    )
    return keys_df if foreign_key.parent_is_unique else keys_df.distinct()


def _find_missing_keys(df: DataFrame, parent_keys: DataFrame, column: str) -> DataFrame:
    """Find unmatched keys with a left join, as Spark may push an anti-join below the distinct."""
    parent_keys = parent_keys.withColumn("_found", lit(True))
    joined = df.select(column).distinct().join(parent_keys, column, "left")
    return materialize(joined.filter(isnull("_found")).select(column), "missing-keys")


def _count_references(tables: Tables, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Count ``uses`` per ``relationship`` and ``key``, flagging keys ``found`` in the parent."""
    by_parent = defaultdict(list)
    for foreign_key in foreign_keys:
        by_parent[foreign_key.parent, foreign_key.parent_column].append(foreign_key)
    return union_all(
        _count_parent_references(tables, fk_group) for fk_group in by_parent.values()
    )


def _count_parent_references(
    tables: Tables, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count all references to one parent column in a single aggregation, without a join."""
    columns = [(foreign_keys[0].parent, foreign_keys[0].parent_column)]
    columns += [(foreign_key.child, foreign_key.column) for foreign_key in foreign_keys]
    tagged_keys = union_all(
        tables[table].select(col(column).alias("key"), lit(source).alias("source"))
        for source, (table, column) in enumerate(columns)
    )
    reference_counts = [
        struct(
            lit(foreign_key.name).alias("relationship"),
            count_if(col("source") == source).alias("uses"),
        )
        for source, foreign_key in enumerate(foreign_keys, start=1)
    ]
    in_parent = col("key").isNotNull() & (F.min("source") == 0)
    return (
        tagged_keys.groupBy("key")
        .agg(in_parent.alias("found"), array(*reference_counts).alias("all_uses"))
        .select(col("key").cast("string"), "found", inline("all_uses"))
        .filter("uses > 0")
    )
