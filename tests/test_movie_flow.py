"""End-to-end tests for the movie flow: persisted output, interruptions and reruns."""

import gzip
import uuid
from pathlib import Path

import pytest

from martwright.operators.integrity import IntegrityError
from martwright.plans.catalog import expected_sql
from martwright.plans.movies import (
    audits,
    flow,
    linkage,
    normalize,
    queries,
    staging,
    trial,
    views,
)
from martwright.plans.movies.mart import SOURCES, Mart
from martwright.plans.movies.staging import DelimitedInputs, ParquetInputs
from martwright.sources.text_log import latest_run_folder
from martwright.sources.warehouse import Warehouse
from tests.support.compare import assert_matches_sql, assert_rows, run_sql
from tests.support.plans import largest_task_share, physical_plan
from tests.support.sessions import NO_BROADCAST, NO_COALESCING, configured
from tests.support.stops import interrupt_before_write

TITLE_COLUMNS = ("tconst", "primary_title", "average_rating", "num_votes")


def list_committed_tables(folder: Path) -> list[str]:
    return sorted(
        "/".join(path.parts[-4:-2]) for path in folder.glob("*/*/v*/_SUCCESS")
    )


def test_foreign_key_violation_blocks_view_publication(spark, empty_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    orphan_df = spark.sql("SELECT 'tt1' AS tconst, 'tt2' AS parent_tconst")
    warehouse.layer("mart").create("episode", orphan_df)
    with pytest.raises(IntegrityError, match="episode_parent"):
        flow.run_movie_flow(spark, empty_dir, str(tmp_path))
    assert not spark.catalog.tableExists(f"{warehouse.name}_reports.rating_by_type")


def test_previous_load_stays_published_until_new_load_passes_audit(
    spark, awkward_dir, empty_dir, tmp_path, monkeypatch
):
    def get_published_row_counts():
        table_names = ["live_mart.title", "live_reports.rating_by_type"]
        return [spark.table(name).count() for name in table_names]

    def fail_audit(*args, **kwargs):
        raise IntegrityError("failed on purpose")

    flow.run_movie_flow(spark, awkward_dir, str(tmp_path / "monday"), "live")
    initial_counts = get_published_row_counts()
    with monkeypatch.context() as patch, pytest.raises(IntegrityError):
        patch.setattr(flow, "require_integrity", fail_audit)
        flow.run_movie_flow(spark, empty_dir, str(tmp_path / "tuesday"), "live")
    assert all(initial_counts) and get_published_row_counts() == initial_counts

    flow.run_movie_flow(spark, empty_dir, str(tmp_path / "tuesday"), "live")
    assert get_published_row_counts() == [0, 0]


@pytest.mark.parametrize(
    "view", ["rating_by_director", "rating_by_actress", "rating_over_time"]
)
def test_views_use_aqe_skew_join_for_hot_title(spark, view):
    base_df = spark.range(90_000, numPartitions=16).selectExpr(
        "id", "string(id) AS text"
    )
    titles_df = base_df.selectExpr("*", "id % 10", "id").toDF(*TITLE_COLUMNS)
    skewed_df = base_df.selectExpr("*", "if(id % 3 = 0, '1', text) AS title")
    tables = {
        "title": titles_df,
        "films": skewed_df.selectExpr(
            "title", "text director", "id numerical_date", "id release_date"
        ),
        "actresses": skewed_df.selectExpr(
            "title debut_title", "text first_name", "text last_name"
        ),
    }
    # Spark's skew threshold is five times the median partition size, so this needs over 8 partitions.
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(spark, NO_BROADCAST | skew_join_conf):
        report_df = spark.sql(views.VIEWS[view], **tables)
        report_df.collect()
    assert "skew=true" in physical_plan(report_df)


@pytest.mark.parametrize("film_count, title_count", [(4000, 50), (50, 30_000)])
def test_many_to_many_title_join_is_distributed_across_tasks(
    spark, film_count, title_count
):
    films_df = spark.range(film_count).toDF("director")
    films_df = films_df.selectExpr(
        "*", "director numerical_date", "director release_date"
    )
    titles_df = (
        spark.range(title_count)
        .selectExpr("id", "'Dawn'", "7", "id")
        .toDF(*TITLE_COLUMNS)
    )
    tables = {"films": films_df.selectExpr("*", "'Dawn' title"), "title": titles_df}
    with configured(spark, NO_BROADCAST | NO_COALESCING):
        pairs_df = spark.sql(views.VIEWS["rating_over_time"], **tables)
        assert (
            pairs_df.count() == pairs_df.distinct().count() == film_count * title_count
        )
        assert largest_task_share(pairs_df) < 0.3


@pytest.mark.parametrize(
    "name", ["principals", "episode", "films", "title_akas", "actresses"]
)
def test_mart_transform_is_idempotent(spark, awkward_dir, layer, name):
    raw_inputs = ParquetInputs(spark, awkward_dir)
    inputs = {table: raw_inputs[table] for table in staging.SCHEMAS}
    Mart(inputs, layer).build([name])
    first_run_df = layer[name]
    Mart(inputs | {SOURCES[name]: first_run_df}, layer).build([name])
    assert_rows(layer[name], first_run_df.collect())


def test_regional_files_are_mapped_to_mart_columns(spark, tmp_path, layer):
    (tmp_path / "films.csv").write_text(
        "Title,Year,Director,Genre,Release Month,Release Date,Cast,Songs\n"
        'Dawn,1950,Ana Bell,social,JAN,,"Eva K, Ana Cole",7\n'
    )
    (tmp_path / "actresses.csv").write_text(
        "Name,Height(in cm),Debut aslead role\nEva K,170,Dawn\nAna Cole,165,Dusk\n"
    )
    staging.stage_inputs(
        DelimitedInputs(spark, str(tmp_path)), layer, ["films", "actresses"]
    )
    mart = Mart(layer)
    assert layer["actresses"].columns == ["Name", "Height_in_cm_", "Debut_aslead_role"]
    assert dict(mart["films"].dtypes)["release_day"] == "bigint"
    expected_film = ("Dawn", "Ana Bell", 1950, "social", "JAN", None, "Eva K, Ana Cole")
    assert_rows(mart["films"], [expected_film])
    assert_rows(mart["actresses"], [("Eva K", 170, "Dawn")])


def test_mart_loads_dumps_with_upstream_file_names_and_headers(spark, tmp_path):
    dumps = {
        "title.basics": ["h " * 8 + "h", r"tt1 movie Dawn Dawn 0 1950 \N 90 Drama"],
        "title.crew": ["h h h", r"tt1 nm1 \N"],
        "title.ratings": ["tconst averageRating numVotes", "tt1 7 12"],
    }
    for name, lines in dumps.items():
        text = "\n".join(lines).replace(" ", "\t")
        (tmp_path / f"{name}.tsv.gz").write_bytes(gzip.compress(text.encode()))
    titles_df = Mart(DelimitedInputs(spark, str(tmp_path)))["title"]
    assert_rows(
        titles_df.select("end_year", "average_rating", "num_votes"), [(0, 7.0, 12)]
    )


@pytest.mark.usefixtures("without_broadcast")
def test_genre_report_avoids_shuffling_large_title_tables(spark, awkward_dir):
    plan = physical_plan(queries.rating_by_genre(spark, awkward_dir))
    assert "SortMergeJoin [tconst" in plan and "hashpartitioning(tconst" not in plan


def test_film_linkage_ranks_by_type_then_year_then_primary_title_then_votes(spark):
    films = [
        ("dawn ", "A", 1950),
        ("Dawn", "B", 1999),
        ("Dawn", "C", None),
        ("Soir", None, 1),
    ]
    films += [("Noon", "D", 1950), (None, "E", 1950)]
    titles = [
        ("old", "movie", "DAWN", "Dawn", 1950, None),
        ("famous", "movie", "Dawn", None, 2005, 90),
        ("renamed", "movie", "Morning", "Dawn", 2010, 9000),
        ("pilot", "tvEpisode", "Dawn", "Dawn", 1999, 50_000),
        ("sketch", "short", "Dawn", "Dawn", 1999, 70_000),
        ("dusk", "videoGame", "Dusk", "Dusk", None, 5),
    ]
    aliases = [("dusk", "soir"), ("dusk", "soir"), ("unknown", "Noon")]
    columns = [
        "tconst",
        "title_type",
        "primary_title",
        "original_title",
        "start_year",
        "num_votes",
    ]
    links_df = linkage.link_films(
        spark.createDataFrame(films, ["title", "director", "release_year"]),
        spark.createDataFrame(titles, columns),
        spark.createDataFrame(aliases, ["title_id", "title"]),
    )
    expected = [
        ("dawn ", "A", "old", "movie", True, False, 1),
        ("Dawn", "B", "famous", "movie", False, False, 3),
        ("Dawn", "C", "famous", "movie", False, False, 3),
        ("Soir", None, "dusk", "videoGame", False, True, 1),
        ("Noon", "D", None, None, False, None, 0),
        (None, "E", None, None, False, None, 0),
    ]
    assert_rows(links_df, expected)


def test_genre_link_migration_is_idempotent(spark, layer):
    titles_df = spark.sql("SELECT 'tt1' AS tconst, 'A,,A' AS genres")
    layer.create("genre_join", normalize.explode_genres(titles_df))
    first_run_rows = normalize.migrate_genre_links_to_keys(layer).collect()
    assert len(first_run_rows) == 3 and layer["genre"].count() == 2
    assert_rows(normalize.migrate_genre_links_to_keys(layer), first_run_rows)


def test_each_genre_has_unique_uuid(spark, data_dir):
    genres_df = queries.genre_dimension(spark, data_dir)
    sql = expected_sql(queries.genre_dimension, "genre_dimension_without_ids")
    assert_matches_sql(genres_df.drop("genre_id"), sql, data_dir)
    ids = [row.genre_id for row in genres_df.collect()]
    assert sorted({str(uuid.UUID(genre_id)) for genre_id in ids}) == sorted(ids)


def test_trial_samples_up_to_500_eligible_rows_without_orphans(spark, data_dir):
    summary = queries.normalize_trial_run(spark, data_dir).collect()
    sql = expected_sql(queries.normalize_trial_run, "trial_eligible_rows")
    assert {row.job_name: row.eligible_rows for row in summary} == dict(
        run_sql(sql, data_dir)[1]
    )
    for _, eligible, sampled, orphans in summary:
        assert sampled <= 500 if eligible is None else sampled == min(eligible, 500)
        assert orphans == 0


def test_trial_output_is_subset_of_full_run(spark, awkward_dir, warehouse, tmp_path):
    mart = Mart(ParquetInputs(spark, awkward_dir), warehouse.layer("mart"))
    mart.build()
    full_layer = warehouse.layer("normalized")
    trial_layer = warehouse.layer("trial")
    normalize.normalize_mart(mart, full_layer)
    trial.run_trial(mart, trial_layer, str(tmp_path / "logs"), size=20)

    for name in trial.PRIMARY_KEYS:
        trial_rows = trial_layer[name].collect()
        full_df = mart["principals"] if name == "credits" else full_layer[name]
        assert trial_rows and set(trial_rows) <= set(full_df.collect())
        assert spark.read.text(str(tmp_path / "logs" / name)).count() == len(trial_rows)


def test_interrupted_trial_blocks_full_run_and_rerun_reconciles_with_logs(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    log_dir = str(tmp_path / "logs")
    with interrupt_before_write("credits"):
        flow.run_movie_flow(
            spark, awkward_dir, warehouse.location, log_folder=log_dir, trial_rows=20
        )
    assert warehouse.layer("normalized").table_names() == []
    flow.run_movie_flow(
        spark, awkward_dir, warehouse.location, log_folder=log_dir, trial_rows=20
    )

    # Inject a trial row that is missing from both the trial log and the full table.
    warehouse.layer("trial").append("actors", spark.sql("SELECT 'Stray' AS first_name"))
    metrics = audits.reconcile_runs(
        warehouse, latest_run_folder(spark, log_dir)
    ).collect()
    mismatches = {
        row.table_name: (row.log_differences, row.trial_only_rows) for row in metrics
    }
    assert mismatches == dict.fromkeys(mismatches, (0, 0)) | {"actors": (1, 1)}
    assert {row.table_name: row.trial_log_lines for row in metrics}["people"] == 20


def test_full_run_after_trial_loads_all_rows(spark, sample_dir):
    metrics = queries.movie_trial_then_full(spark, sample_dir).collect()
    _, expected = run_sql(expected_sql(queries.normalize_full_run), sample_dir)
    assert {row[:2] for row in metrics} == {
        row[:2] for row in expected if row[0] != "genre"
    }
    for (
        name,
        full_count,
        full_log_count,
        trial_count,
        trial_log_count,
        *mismatches,
    ) in metrics:
        assert (full_log_count, trial_log_count, *mismatches) == (
            full_count,
            trial_count,
            0,
            0,
        )
        assert trial_count == min(full_count, 500) or name not in ("people", "actors")
