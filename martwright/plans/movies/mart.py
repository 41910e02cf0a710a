"""The eight mart tables: consolidated, typed, deduplicated and free of orphan rows.

Each table is a single lazy plan over staging and is written once. Titles and people are joined to
nearly every other table, so they are bucketed by id when they are too large to broadcast.
"""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count, when

from martwright.concurrency import run_for_each
from martwright.functions.text import parse_integer
from martwright.operators.integrity import (
    ForeignKey,
    drop_orphans,
    check_key_uniqueness,
    mark_orphans,
    topological_batches,
    require_integrity,
)
from martwright.operators.joins import skew_aware_join, prefilter_lookup
from martwright.operators.profiling import count_rows
from martwright.operators.ranking import nulls_last, deduplicate_by_key
from martwright.plans.movies.staging import read_staging_table
from martwright.sources.storage import measured
from martwright.sources.tables import Tables
from martwright.sources.warehouse import Buckets, Layer

# Maps each mart table to its source staging table.
SOURCES = {
    "title": "title_basics",
    "name_basics": "name_basics",
    "principals": "title_principals",
    "episode": "title_episode",
    "title_akas": "title_akas",
    "films": "films",
    "actors": "actors",
    "actresses": "actresses",
}

PRIMARY_KEYS = {
    "title": ["tconst"],
    "name_basics": ["nconst"],
    "principals": ["nconst", "tconst"],
    "episode": ["tconst", "parent_tconst"],
    "title_akas": ["title_id", "ordering"],
    "films": ["title", "director"],
    "actors": ["full_name"],
    "actresses": ["full_name"],
}

# Bucketing column for each table that other tables reference by a unique id.
BUCKET_COLUMNS = {"title": "tconst", "name_basics": "nconst"}

# Sort order for tables deduplicated by primary key; the first row per key is kept.
# Duplicate keys in other tables are reported but not removed.
DEDUP_ORDER = {
    "principals": ["ordering"],
    "films": ["release_year", "release_month", "release_day", "genre", "cast_list"],
}

FOREIGN_KEYS = (
    ForeignKey("credit_person", "principals", "nconst", "name_basics", "nconst"),
    ForeignKey("credit_title", "principals", "tconst", "title", "tconst"),
    ForeignKey("episode_title", "episode", "tconst", "title", "tconst"),
    ForeignKey("episode_parent", "episode", "parent_tconst", "title", "tconst"),
    ForeignKey("alias_title", "title_akas", "title_id", "title", "tconst"),
    ForeignKey(
        "actress_debut",
        "actresses",
        "debut_title",
        "films",
        "title",
        parent_is_unique=False,
    ),
)

CREDIT_COLUMNS = ("tconst", "ordering", "nconst", "category", "job")


def filter_titles_with_crew(staging: Tables) -> DataFrame:
    """Return the staged titles that have a crew row. Only these are loaded into the mart."""
    return staging["title_basics"].join(staging["title_crew"], "tconst", "left_semi")


def consolidate_titles(staging: Tables) -> DataFrame:
    """Join title basics to crew (required) and ratings (optional)."""
    basics = _parse_integer_columns(
        staging["title_basics"], "start_year", "end_year", "runtime_minutes"
    )
    crew = staging["title_crew"]
    ratings = read_staging_table(staging, "title_ratings")
    return basics.join(crew, "tconst").join(ratings, "tconst", "left")


def cast_people_years(people: DataFrame) -> DataFrame:
    """Parse ``birth_year`` and ``death_year`` as integers."""
    return _parse_integer_columns(people, "birth_year", "death_year")


class Mart:
    """Look up mart tables by name: read from ``layer`` if stored, else derived from ``staging``."""

    def __init__(self, staging: Tables, layer: Layer | None = None):
        self.staging = staging
        self.layer = layer

    def __getitem__(self, name: str) -> DataFrame:
        return self.layer[name] if self.is_stored(name) else self.derive(name)

    def derive(self, name: str, observation: Observation | None = None) -> DataFrame:
        """Build the lazy plan that computes a mart table from staging.

        For deduplicated tables, ``observation`` counts the rows left before orphans are dropped.
        """
        if name == "title":
            return consolidate_titles(self.staging)
        if name == "name_basics":
            return cast_people_years(self.source(name))
        return _enforce_constraints(
            name, self.source(name), self.parents(_get_foreign_keys(name)), observation
        )

    def credits_of(self, people: DataFrame) -> DataFrame:
        """Return the credits for a subset of mart people without processing unrelated titles."""
        is_stored = self.is_stored("principals")
        people = people.select("nconst")
        credits = self["principals"] if is_stored else self.source("principals")
        matched_credits = skew_aware_join(
            credits.select(*CREDIT_COLUMNS), people, "nconst", "left_semi"
        )
        if is_stored:
            return matched_credits
        matched_credits = measured(matched_credits, "credits")
        title_tables = {
            name: prefilter_lookup(
                self.staging[name].select("tconst"), matched_credits.select("tconst")
            )
            for name in ("title_basics", "title_crew")
        }
        parents = {
            "name_basics": people,
            "title": filter_titles_with_crew(title_tables),
        }
        return _enforce_constraints("principals", matched_credits, parents)

    def is_stored(self, name: str) -> bool:
        """Return whether the table exists in the layer, so is read rather than computed."""
        return self.layer is not None and name in self.layer

    def source(self, name: str) -> DataFrame:
        """Return the staging rows for a mart table, before any cleanup."""
        return read_staging_table(self.staging, SOURCES[name])

    def parents(self, foreign_keys: Iterable[ForeignKey]) -> dict[str, DataFrame]:
        """Map each parent table to the cheapest DataFrame containing exactly its key values."""

        def get_key_source(name: str) -> DataFrame:
            if self.is_stored(name):
                return self.layer[name]
            return self._title_ids if name == "title" else self.source(name)

        return {
            name: get_key_source(name) for name in {fk.parent for fk in foreign_keys}
        }

    def build(self, names: Iterable[str] = SOURCES) -> dict[str, int]:
        """Write mart tables in dependency order, overwriting existing ones.

        Returns the number of distinct staged keys for each deduplicated table written.
        """
        observations = {name: Observation() for name in DEDUP_ORDER}
        written = {}
        for batch in topological_batches(names, FOREIGN_KEYS):
            written |= run_for_each(
                self.layer.spark,
                batch,
                lambda name: self._write(name, observations.get(name)),
            )
        # Spark emits no observed metrics for a subplan that it finds to be empty.
        return {
            name: observations[name].get.get("rows", 0)
            for name in observations
            if name in written
        }

    def verify(self, name: str) -> None:
        """Raise if a stored table has orphan rows or, for deduplicated tables, duplicate keys."""
        foreign_keys = _get_foreign_keys(name)
        keys = {name: PRIMARY_KEYS[name]} if name in DEDUP_ORDER else {}
        require_integrity(
            self.parents(foreign_keys) | {name: self.layer[name]}, keys, foreign_keys
        )

    def staged_key_audit(self, names: Iterable[str] = SOURCES) -> DataFrame:
        """Return the staged row count and distinct key count for each mart table."""
        keys = {name: PRIMARY_KEYS[name] for name in names}
        return check_key_uniqueness({name: self.source(name) for name in keys}, keys)

    def ledger(self, distinct_key_counts: dict[str, int]) -> DataFrame:
        """Reconcile staged row counts with duplicates removed, orphans removed and rows stored."""
        staged_counts = count_rows({name: self.source(name) for name in SOURCES})
        mart_counts = count_rows({name: self.layer[name] for name in SOURCES})
        key_count_exprs = (
            when(col("table_name") == name, n)
            for name, n in distinct_key_counts.items()
        )
        deduped_count = coalesce(*key_count_exprs, "row_count")
        return staged_counts.join(
            mart_counts.toDF("table_name", "mart_rows"), "table_name"
        ).select(
            "table_name",
            col("row_count").alias("staged_rows"),
            (col("row_count") - deduped_count).alias("duplicates_removed"),
            (deduped_count - col("mart_rows")).alias("orphans_removed"),
            "mart_rows",
        )

    @cached_property
    def _title_ids(self) -> DataFrame:
        """The mart's title ids, computed once and reused by all foreign key joins and checks."""
        return measured(
            filter_titles_with_crew(self.staging).select("tconst"), "title-ids"
        )

    def _write(self, name: str, observation: Observation | None) -> DataFrame:
        bucket_column = BUCKET_COLUMNS.get(name)
        buckets = (
            Buckets.unless_small(self.source(name), bucket_column)
            if bucket_column
            else None
        )
        return self.layer.replace(name, self.derive(name, observation), buckets)


def _enforce_constraints(
    name: str, df: DataFrame, parents: Tables, observation: Observation | None = None
) -> DataFrame:
    """Drop orphan rows and, for tables in ``DEDUP_ORDER``, deduplicate by primary key."""
    if name not in DEDUP_ORDER:
        return drop_orphans(df, parents, _get_foreign_keys(name))
    if name == "principals":
        df = df.select(*CREDIT_COLUMNS)
    # Flag orphans first so that deduplication can reuse the partitioning of the last join.
    # Drop them last so that the observed row count includes every staged key.
    flagged_df = mark_orphans(df, parents, _get_foreign_keys(name))
    # Source dumps are sorted by their leading columns, so the key sorts fastest in this order.
    key_columns = [column for column in df.columns if column in PRIMARY_KEYS[name]]
    deduped_df = deduplicate_by_key(
        flagged_df, key_columns, nulls_last(*DEDUP_ORDER[name])
    )
    if observation:
        deduped_df = deduped_df.observe(observation, count("*").alias("rows"))
    return deduped_df.filter(~col("is_orphan")).drop("is_orphan")


def _get_foreign_keys(child_table: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.child == child_table]


def _parse_integer_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({column: parse_integer(col(column)) for column in columns})
