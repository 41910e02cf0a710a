"""Entry points for the movie jobs, each run against a directory of raw Parquet tables."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.operators.integrity import check_key_uniqueness, require_integrity
from martwright.operators.pairs import find_cooccurring_pairs
from martwright.operators.profiling import estimate_keys
from martwright.operators.unions import union_all, union_labelled
from martwright.plans.movies import (
    audits,
    catalog_reports,
    flow,
    linkage,
    normalize,
    rating_models,
    regional_reports,
    roster,
    trial,
)
from martwright.plans.movies.credit_graph import build_credit_graph
from martwright.plans.movies.mart import (
    Mart,
    consolidate_titles,
    filter_titles_with_crew,
    cast_people_years,
)
from martwright.plans.movies.staging import ParquetInputs
from martwright.sources.storage import measured, scratch_folder
from martwright.sources.text_log import latest_run_folder, run_folder
from martwright.sources.warehouse import Layer, Warehouse

logger = logging.getLogger(__name__)


# Mart builds and audits


def movie_mart_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return the mean ratings by type, region, genre and month."""
    reports = flow.run_movie_flow(spark, data_dir, scratch_folder(spark, "warehouse"))
    group_keys = {
        "rating_by_type": "title_type",
        "rating_by_region": "region_code",
        "rating_by_genre": "genre",
        "rating_by_month": "release_month",
    }
    ratings_by_view = {
        view: reports.view(view).selectExpr(
            f"string({key}) AS group_key", "average_rating"
        )
        for view, key in group_keys.items()
    }
    return union_labelled(ratings_by_view, "view_name")


def movie_trial_then_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline, keeping trial tables and text logs, and reconcile both with full tables."""
    warehouse_dir = scratch_folder(spark, "warehouse")
    log_dir = scratch_folder(spark, "logs")
    flow.run_movie_flow(
        spark, data_dir, warehouse_dir, log_folder=log_dir, trial_rows=trial.TRIAL_ROWS
    )
    return audits.reconcile_runs(
        Warehouse(spark, warehouse_dir), latest_run_folder(spark, log_dir)
    )


def mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eight mart tables and return a row count reconciliation for each."""
    return flow.rebuild_mart(ParquetInputs(spark, data_dir), Warehouse.scratch(spark))


def mart_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the title table: basics joined to crew and, where available, ratings."""
    return _build_mart_table(spark, data_dir, "title")


def mart_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy people into the mart, then rewrite the table in place with years cast to integers."""
    mart = Warehouse.scratch(spark).layer("mart")
    people = mart.create("name_basics", ParquetInputs(spark, data_dir)["name_basics"])
    return mart.replace("name_basics", cast_people_years(people))


def mart_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first-billed credit for each known person on each mart title."""
    return _build_mart_table(spark, data_dir, "principals")


def mart_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the episodes whose own title and parent series both exist in the mart."""
    return _build_mart_table(spark, data_dir, "episode")


def mart_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the regional films, deterministically deduplicated by title and director."""
    return _build_mart_table(spark, data_dir, "films")


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys in the raw tables with their row counts."""
    return audits.repeated_keys(ParquetInputs(spark, data_dir))


def audit_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orphaned foreign key values in the raw tables with their row counts."""
    return audits.find_orphan_keys(ParquetInputs(spark, data_dir))


def audit_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact row counts and distinct key counts for each mart table's raw source."""
    return Mart(ParquetInputs(spark, data_dir)).staged_key_audit()


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct key counts for the large raw tables, scanning each table once."""
    raw = ParquetInputs(spark, data_dir)
    keys_by_table = {
        "title_principals": {
            "credit_pair": ["nconst", "tconst"],
            "credit_person": ["nconst"],
            "credit_title": ["tconst"],
        },
        "title_akas": {"alias": ["title_id", "ordering"]},
        "title_episode": {"series": ["parent_tconst"]},
        "films": {"film": ["title", "director"]},
    }
    return union_all(
        estimate_keys(raw[table], keys) for table, keys in keys_by_table.items()
    )


def people_change_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a roster of people, reconcile it with the credits and return the updated table."""
    raw = ParquetInputs(spark, data_dir)
    layer = Warehouse.scratch(spark).layer("roster")
    roster.create_roster(layer, raw["name_basics"])
    timestamp = datetime(2021, 2, 2, 4, 22, 40)
    affected_rows = roster.reconcile_roster(layer, raw["title_principals"], timestamp)
    logger.info("Roster rows changed: %s", affected_rows)
    return layer[roster.TABLE]


# Normalization


def normalize_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and log all six normalized tables, then compare row counts with distinct key counts."""
    layer = _build_normalized_layer(spark, data_dir, logged=True)
    require_integrity(layer, foreign_keys=normalize.FOREIGN_KEYS)
    return check_key_uniqueness(layer, normalize.PRIMARY_KEYS)


def audit_normalized_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six normalized tables and list their duplicate keys, such as name collisions."""
    return audits.find_duplicate_normalized_keys(
        _build_normalized_layer(spark, data_dir, logged=False)
    )


def normalize_trial_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every normalization job on at most 500 source rows, in a separate trial layer."""
    mart = Mart(ParquetInputs(spark, data_dir))
    warehouse = Warehouse.scratch(spark)
    return trial.run_trial(
        mart, warehouse.layer("trial"), run_folder(warehouse.log_folder)
    )


def normalize_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and log the regional actors with their names split."""
    actors = Mart(ParquetInputs(spark, data_dir))["actors"]
    return _write_and_log("actors", normalize.split_performer_names(actors))


def normalize_actresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and log the distinct regional actresses with a known debut, with their names split."""
    actresses = Mart(ParquetInputs(spark, data_dir))["actresses"]
    return _write_and_log(
        "actresses", normalize.split_performer_names(actresses.distinct())
    )


def normalize_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and log the catalog's people with their names split and years cast to integers."""
    people = Mart(ParquetInputs(spark, data_dir))["name_basics"]
    return _write_and_log("people", normalize.split_people_names(people))


def normalize_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and log the regional films with their release month number, date and day ordinal."""
    films = Mart(ParquetInputs(spark, data_dir))["films"]
    return _write_and_log("films", normalize.add_release_dates(films))


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each mart title's genre list, then write and log the rows."""
    return _write_and_log("genre_pairs", _genre_pairs(spark, data_dir))


def genre_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and log the genre dimension with newly generated UUID surrogate keys."""
    genres = normalize.build_genre_table(
        _genre_pairs(spark, data_dir), repeatable=False
    )
    return _write_and_log("genre", genres)


def genre_junction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the junction table with genre names, then migrate it in place to deterministic keys."""
    layer = Warehouse.scratch(spark).layer("normalized")
    layer.create("genre_join", _genre_pairs(spark, data_dir))
    return normalize.migrate_genre_links_to_keys(layer)


def crew_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and log the junction table linking mart titles to their known directors and writers."""
    raw = ParquetInputs(spark, data_dir)
    crews = raw["title_crew"].join(raw["title_basics"], "tconst", "left_semi")
    return _write_and_log(
        "crew_links", normalize.build_crew_links(crews, raw["name_basics"])
    )


def credits_of_sampled_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic sample of 500 people with all of their mart credits."""
    mart = Mart(ParquetInputs(spark, data_dir))
    warehouse = Warehouse.scratch(spark)
    log_folder = run_folder(warehouse.log_folder)
    return trial.sample_people_with_credits(mart, warehouse.layer("sample"), log_folder)


# Published views


def rating_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mean rating and total votes per genre, highest rated first."""
    return _publish_report(spark, data_dir, "rating_by_genre")


def rating_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mean rating per title type for titles with a start year after 1990."""
    return _publish_report(spark, data_dir, "rating_by_type")


def rating_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mean rating per region, counting a title once per alias in that region."""
    return _publish_report(spark, data_dir, "rating_by_region")


def rating_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish regional films that have a release date, joined to rated catalog titles by name."""
    return _publish_report(spark, data_dir, "rating_over_time")


def rating_by_actress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rating and votes for each actress's debut, matched by name, highest rated first."""
    return _publish_report(spark, data_dir, "rating_by_actress")


def rating_by_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten highest-rated regional directors whose films match five or more titles."""
    return _publish_report(spark, data_dir, "rating_by_director")


def rating_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rating and votes of regional films by release month."""
    return _publish_report(spark, data_dir, "rating_by_month")


# Catalog reports


def longest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest series with more than ten episodes."""
    raw = ParquetInputs(spark, data_dir)
    episodes = raw["title_episode"]
    titles = filter_titles_with_crew(raw)
    return catalog_reports.longest_series(episodes, titles, more_than=10, k=10)


def rating_by_series_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate series and episode ratings by episode count."""
    raw = ParquetInputs(spark, data_dir)
    return catalog_reports.rating_by_series_length(
        raw["title_episode"], consolidate_titles(raw)
    )


def titles_above_type_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart titles rated above the mean for their title type."""
    return catalog_reports.above_type_average(
        consolidate_titles(ParquetInputs(spark, data_dir))
    )


def rating_by_adult_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings and votes by adult flag for titles with a start year after 2000."""
    titles = consolidate_titles(ParquetInputs(spark, data_dir))
    return catalog_reports.rating_by_adult_flag(titles, started_after=2000)


def top_rated_shorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated shorts."""
    raw = ParquetInputs(spark, data_dir)
    return catalog_reports.top_rated(
        raw["title_basics"], raw["title_ratings"], "short", k=10
    )


def regions_by_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten regions whose titles have the most votes."""
    return catalog_reports.most_voted_regions(_region_totals(spark, data_dir), k=10)


def regions_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated regions with more than 1,000 votes."""
    totals = _region_totals(spark, data_dir)
    return catalog_reports.best_rated_regions(totals, more_votes_than=1000, k=10)


def approx_people_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct people credited on titles with an alias in each region."""
    raw = ParquetInputs(spark, data_dir)
    return catalog_reports.people_per_region(raw["title_akas"], raw["title_principals"])


def episode_actor_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-billed actor credits on episodes."""
    raw = ParquetInputs(spark, data_dir)
    credits = raw["title_principals"]
    episodes = raw["title_episode"]
    return catalog_reports.first_episode_credits(
        credits, episodes, category="actor", k=10
    )


def regional_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-billed credits on titles with a French alias, joined to that alias."""
    raw = ParquetInputs(spark, data_dir)
    credits = raw["title_principals"]
    aliases = raw["title_akas"]
    return catalog_reports.first_regional_credits(credits, aliases, region="FR", k=10)


def credits_with_optional_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw credit, with the person's name where available."""
    raw = ParquetInputs(spark, data_dir)
    return catalog_reports.credits_with_names(
        raw["title_principals"], raw["name_basics"]
    )


def actor_filmography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every actor and actress with each title they appeared in."""
    raw = ParquetInputs(spark, data_dir)
    credits = raw["title_principals"]
    people = raw["name_basics"]
    titles = raw["title_basics"]
    return catalog_reports.filmography(credits, people, titles)


def frequent_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of people credited together on two or more titles, as both (a, b) and (b, a)."""
    credits = ParquetInputs(spark, data_dir)["title_principals"]
    pairs = find_cooccurring_pairs(credits, group="tconst", member="nconst")
    return pairs.toDF("first_nconst", "second_nconst", "shared_titles")


def rating_by_contributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings and votes per director, writer and cast member with 5+ rated titles."""
    raw = ParquetInputs(spark, data_dir)
    return catalog_reports.rating_by_contributor(
        consolidate_titles(raw),
        raw["title_principals"],
        raw["name_basics"],
        min_titles=5,
    )


def graph_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write titles and people as a graph and return each node with its in-degree and out-degree."""
    layer = Warehouse.scratch(spark).layer("graph")
    graph = build_credit_graph(ParquetInputs(spark, data_dir)).store(layer)
    return graph.with_degrees().select(
        col("element_id").alias("node_id"),
        col("node_labels")[0].alias("node_label"),
        "node_name",
        "out_degree",
        "in_degree",
    )


# Regional cinema reports


def director_first_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten directors, ordered by name, who debuted after 1930."""
    films = ParquetInputs(spark, data_dir)["films"]
    return regional_reports.directors_starting_after(films, year=1930, k=10)


def prolific_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten known directors with the most films."""
    return regional_reports.prolific_directors(
        ParquetInputs(spark, data_dir)["films"], k=10
    )


def actor_height_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten greatest heights shared by at least ten actors."""
    actors = ParquetInputs(spark, data_dir)["actors"]
    return regional_reports.common_heights(actors, min_actors=10, k=10)


def debuts_in_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest debuts in the ``social`` genre."""
    raw = ParquetInputs(spark, data_dir)
    return regional_reports.earliest_debuts(
        raw["films"], raw["actresses"], "social", k=10
    )


def debut_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten actresses whose debut title matches the most films."""
    raw = ParquetInputs(spark, data_dir)
    return regional_reports.debut_match_counts(raw["films"], raw["actresses"], k=10)


def cast_list_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known actors that appear in each film's cast list."""
    raw = ParquetInputs(spark, data_dir)
    return regional_reports.cast_list_matches(raw["films"], raw["actors"])


def film_catalog_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count regional films matching zero, one or many mart titles, to assess name as a join key."""
    raw = ParquetInputs(spark, data_dir)
    films = raw["films"].select("title", "director").distinct()
    return regional_reports.title_match_histogram(films, filter_titles_with_crew(raw))


def film_title_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each regional film to its most likely mart title."""
    mart = Mart(ParquetInputs(spark, data_dir))
    return linkage.link_films(mart["films"], mart["title"], mart.source("title_akas"))


def release_date_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the release dates of regional films with their ratings and vote counts."""
    mart = Mart(ParquetInputs(spark, data_dir))
    dated_films = normalize.add_release_dates(mart["films"])
    return regional_reports.release_date_correlation(dated_films, mart["title"])


# Models


def rating_factor_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear weights for rating on year, votes, region count, cast size and episodes."""
    return rating_models.fit_feature_weights(
        rating_models.title_factors(ParquetInputs(spark, data_dir))
    )


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for unrated titles and for a holdout set of ids ending in 0 or 5."""
    raw = ParquetInputs(spark, data_dir)
    is_holdout = col("tconst").endswith("0") | col("tconst").endswith("5")
    predictions, metrics = rating_models.predict_ratings(
        consolidate_titles(raw), raw["title_principals"], raw["title_akas"], is_holdout
    )
    logger.info(
        "RMSE on %d held-out titles: %.4f, against %.4f for the mean rating",
        metrics.titles,
        metrics.model_rmse,
        metrics.baseline_rmse,
    )
    return predictions


def _build_mart_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    mart = Mart(ParquetInputs(spark, data_dir), Warehouse.scratch(spark).layer("mart"))
    mart.build([name])
    mart.verify(name)
    return mart[name]


def _build_normalized_layer(spark: SparkSession, data_dir: str, logged: bool) -> Layer:
    raw = ParquetInputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    mart = {
        name: Mart(raw)[name]
        for name in ("name_basics", "films", "actors", "actresses")
    }
    mart["title"] = measured(
        filter_titles_with_crew(raw).select("tconst", "genres"), "titles"
    )
    layer = warehouse.layer("normalized")
    normalize.normalize_mart(
        mart, layer, run_folder(warehouse.log_folder) if logged else None
    )
    return layer


def _write_and_log(name: str, rows: DataFrame) -> DataFrame:
    warehouse = Warehouse.scratch(rows.sparkSession)
    log_folder = run_folder(warehouse.log_folder)
    return normalize.store(warehouse.layer("normalized"), name, rows, log_folder)


def _genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.explode_genres(
        filter_titles_with_crew(ParquetInputs(spark, data_dir))
    )


def _publish_report(spark: SparkSession, data_dir: str, view: str) -> DataFrame:
    return flow.publish_report(
        ParquetInputs(spark, data_dir), Warehouse.scratch(spark), view
    )


def _region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = ParquetInputs(spark, data_dir)
    return catalog_reports.region_totals(raw["title_akas"], raw["title_ratings"])
