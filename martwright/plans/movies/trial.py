"""Trial runs of the normalization jobs on small samples that preserve referential integrity.

Each sample is written before downstream steps read it, because ``limit`` is non-deterministic.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from martwright.concurrency import run_for_each, run_concurrently
from martwright.operators.integrity import (
    ForeignKey,
    find_dangling_references,
    drop_orphans,
    check_key_uniqueness,
    require_integrity,
)
from martwright.operators.profiling import count_rows
from martwright.operators.ranking import deterministic_sample
from martwright.operators.unions import union_all
from martwright.plans.movies import normalize
from martwright.plans.movies.mart import Mart
from martwright.sources.storage import materialize
from martwright.sources.tables import conform_to_schema
from martwright.sources.text_log import write_text_shards
from martwright.sources.warehouse import Layer

logger = logging.getLogger(__name__)

TRIAL_ROWS = 500

PRIMARY_KEYS = {**normalize.PRIMARY_KEYS, "credits": ["tconst", "nconst"]}

# Each foreign key is named after the job that writes its child table.
_PERSON_FK = ForeignKey("credits", "credits", "nconst", "people", "nconst")
_DEBUT_FK = ForeignKey("actresses", "actresses", "debut_title", "films", "title")
_GENRE_FK = ForeignKey("genres", "genre_join", "genre_id", "genre", "genre_id")
FOREIGN_KEYS = (_PERSON_FK, _DEBUT_FK, _GENRE_FK)

# Sampled titles are also stored because the genre tables are derived from them.
_SCHEMAS = {**normalize.SCHEMAS, "title": "tconst string, genres string"}


def write_trial(
    mart: Mart, layer: Layer, size: int = TRIAL_ROWS
) -> dict[str, DataFrame]:
    """Run each job on at most ``size`` source rows, skipping tables that already exist.

    Returns the eligible source rows for each job that is sampled independently of other jobs.
    """
    films = mart["films"]
    rated_titles = mart["title"].filter("average_rating IS NOT NULL")
    eligible_by_job = {"people": mart["name_basics"], "actors": mart["actors"]}

    def create_if_missing(name: str, build_df: Callable[[], DataFrame]) -> None:
        if name not in layer:
            layer.create(
                name, conform_to_schema(build_df().limit(size), _SCHEMAS[name])
            )

    def materialize_eligible(job: str, table: str, df: DataFrame) -> DataFrame:
        eligible_by_job[job] = df if mart.is_stored(table) else materialize(df, job)
        return eligible_by_job[job]

    def write_people_and_credits() -> None:
        create_if_missing(
            "people", lambda: normalize.split_people_names(eligible_by_job["people"])
        )
        create_if_missing("credits", lambda: mart.credits_of(layer["people"]))

    def write_actors() -> None:
        create_if_missing(
            "actors", lambda: normalize.split_performer_names(eligible_by_job["actors"])
        )

    def write_films_and_actresses() -> None:
        dated_films = films.dropna(subset=["release_month", "release_day"])
        dated_films = materialize_eligible("films", "films", dated_films)
        create_if_missing("films", lambda: normalize.add_release_dates(dated_films))
        matched_actresses = drop_orphans(mart.source("actresses"), layer, [_DEBUT_FK])
        create_if_missing(
            "actresses", lambda: normalize.split_performer_names(matched_actresses)
        )

    def write_genres() -> None:
        titles = materialize_eligible(
            "genres", "title", rated_titles.select("tconst", "genres")
        )
        create_if_missing("title", lambda: titles)
        normalize.normalize_mart(layer, layer, names=["genre", "genre_join"])

    run_concurrently(
        layer.spark,
        write_people_and_credits,
        write_actors,
        write_films_and_actresses,
        write_genres,
    )
    return eligible_by_job


def log_trial(layer: Layer, log_folder: str) -> None:
    """Write the stored trial tables to ``log_folder`` as text."""
    run_for_each(
        layer.spark,
        PRIMARY_KEYS,
        lambda name: write_text_shards(layer[name], log_folder, name),
    )


def run_trial(
    mart: Mart, layer: Layer, log_folder: str, size: int = TRIAL_ROWS
) -> DataFrame:
    """Write the trial tables to an empty layer and log their row and distinct key counts.

    Returns the eligible, sampled and orphan row counts per ``job_name``.
    """
    eligible_by_job = write_trial(mart, layer, size)
    audit = check_key_uniqueness(layer, PRIMARY_KEYS)
    metrics, _ = run_concurrently(
        layer.spark, audit.collect, lambda: log_trial(layer, log_folder)
    )
    for table, row_count, key_count, _ in metrics:
        logger.info(
            "Trial table %s has %d rows and %d distinct keys",
            table,
            row_count,
            key_count,
        )
    return _summarize_trial(eligible_by_job, layer)


def sample_people_with_credits(
    mart: Mart, layer: Layer, log_folder: str, size: int = TRIAL_ROWS
) -> DataFrame:
    """Write a deterministic sample of people and all their credits, and return the credits."""
    sample = deterministic_sample(mart["name_basics"], "nconst", size)
    people = layer.replace("people", normalize.split_people_names(sample))
    stored_credits = normalize.store(
        layer, "credits", mart.credits_of(people), log_folder
    )
    require_integrity(layer, foreign_keys=[_PERSON_FK])
    return stored_credits


def _summarize_trial(eligible_by_job: dict[str, DataFrame], layer: Layer) -> DataFrame:
    samples = {
        job: layer[job] for job in ("people", "actors", "films", "actresses", "credits")
    }
    orphans = find_dangling_references(layer, FOREIGN_KEYS)
    metrics = [
        count_rows(eligible_by_job).toDF("job_name", "eligible_rows"),
        count_rows({**samples, "genres": layer["title"]}).toDF(
            "job_name", "taken_rows"
        ),
        orphans.select(col("relationship").alias("job_name"), "orphan_rows"),
    ]
    return (
        union_all(metrics, allow_missing_columns=True)
        .groupBy("job_name")
        .agg(
            F.sum("eligible_rows").alias("eligible_rows"),
            F.sum("taken_rows").alias("taken_rows"),
            zeroifnull(F.sum("orphan_rows")).alias("orphan_rows"),
        )
    )
