"""Check reports against hand-computed results to catch bugs shared by the code and reference SQL.

The test data has a row on each side of every threshold, and a tie and a null for every sort order.
"""

import logging
import shutil
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martwright.functions.text import MISSING
from martwright.plans.catalog import QUERIES
from tests.support.compare import assert_rows


@pytest.fixture
def run(spark, empty_dir, tmp_path):
    """Run a query on the given rows. All other tables are empty and all other columns are null."""

    def run_query(name: str, **tables: list[dict]):
        data_dir = shutil.copytree(empty_dir, tmp_path / name)
        for table, rows in tables.items():
            path = data_dir / f"{table}.parquet"
            pq.write_table(pa.Table.from_pylist(rows, pq.read_schema(path)), path)
        return QUERIES[name](spark, str(data_dir))

    return run_query


def make_records(columns: str, rows: list[tuple], **constants) -> list[dict]:
    return [dict(zip(columns.split(), row), **constants) for row in rows]


def catalog(columns: str, rows: list[tuple]) -> dict[str, list[dict]]:
    """Build title tables with IDs ``t0``, ``t1``, etc. Rows end with a nullable rating and votes."""
    titles = make_records(f"{columns} average_rating num_votes", rows)
    titles = [dict(title, tconst=f"t{index}") for index, title in enumerate(titles)]
    rated_titles = [title for title in titles if title["average_rating"] is not None]
    return {"title_basics": titles, "title_crew": titles, "title_ratings": rated_titles}


def make_alias_records(rows: list[tuple]) -> list[dict]:
    return make_records(
        "ordering title_id region_code", [(n, *row) for n, row in enumerate(rows)]
    )


def test_rating_by_genre(run):
    titles = [
        ("Drama,Drama", 8, 10),
        ("Drama,", 2, 1),
        (MISSING, None),
        (None, 9, 5),
        ("X", 9, 5),
    ]
    tables = catalog("genres", titles)
    report_df = run(
        "rating_by_genre", **tables | {"title_crew": tables["title_crew"][:-1]}
    )
    assert_rows(
        report_df,
        [("Drama", 6.0, 21), ("", 2.0, 1), (MISSING, None, None)],
        ordered=True,
    )


def test_rating_by_type_and_by_adult_flag(run):
    titles = [
        ("movie", 0, "1990", 1, 1),
        ("movie", 0, "1991", 4, 2),
        ("movie", 0, "2000", 6, 4),
    ]
    titles += [
        (None, 0, "2001", 7, 8),
        ("short", None, "2001", None),
        ("game", 1, "20??", 5, 9),
    ]
    tables = catalog("title_type is_adult start_year", titles)
    assert_rows(
        run("rating_by_type", **tables), [("movie", 5.0), (None, 7.0), ("short", None)]
    )
    assert_rows(
        run("rating_by_adult_flag", **tables), [(0, 7.0, 8), (None, None, None)]
    )


def test_rating_by_region(run):
    aliases = [
        ("t0", "FR"),
        ("t0", "FR"),
        ("t1", "FR"),
        ("t2", "FR"),
        ("t2", "fr"),
        ("t9", "US"),
    ]
    aliases = make_alias_records([*aliases, ("t0", MISSING), ("t0", None)])
    report_df = run(
        "rating_by_region", **catalog("", [(9, 1), (3, 1), (None,)]), title_akas=aliases
    )
    assert_rows(report_df, [("FR", 7.0), ("fr", None)])


def test_regions_by_votes_and_by_rating(run):
    aliases = make_alias_records(
        [("t0", "US"), ("t1", None), ("t1", "FR"), ("t1", "DE"), *[("t2", "IN")] * 2]
    )
    tables = catalog("", [(9, 1000), (5, 1001), (2, 600)]) | {"title_akas": aliases}
    tied_rows = [(region, 5.0, 1001) for region in ("DE", "FR", None)]
    expected_by_votes = [("IN", 2.0, 1200), *tied_rows, ("US", 9.0, 1000)]
    assert_rows(run("regions_by_votes", **tables), expected_by_votes, ordered=True)
    assert_rows(
        run("regions_by_rating", **tables),
        [*tied_rows, ("IN", 2.0, 1200)],
        ordered=True,
    )


def test_rating_by_month_and_over_time(run):
    films = [
        ("Dawn", "A", 2000, "FEB", 30),
        ("Dawn", "A", 2001, "MAY", 1),
        ("Dawn", "B", 1, "Jan"),
    ]
    films += [
        ("Dusk", "A", None, "FEB", 1),
        ("Dusk", "B", 1, "DEC", 2),
        ("Noon", "A", 1, "JAN", 1),
    ]
    titles = [
        ("Dawn", 9, 1),
        ("Dawn", 6, 2),
        ("Dusk", 3, 4),
        ("Noon", None),
        ("dawn", 1, 8),
    ]
    tables = catalog("primary_title", titles)
    columns = "title director release_year release_month release_day"
    tables["regional_films"] = make_records(columns, films)
    expected_by_month = [(1, None, None), (2, 6.0, 7), (12, 3.0, 4)]
    assert_rows(run("rating_by_month", **tables), expected_by_month, ordered=True)
    expected_over_time = [
        (730_060, None, 9.0, 1),
        (730_060, None, 6.0, 2),
        (697, date(1, 12, 2), 3.0, 4),
    ]
    assert_rows(run("rating_over_time", **tables), expected_over_time)


def test_rating_by_director(run):
    titles = [
        *[("Four", 6, 1)] * 4,
        ("Best", 10, 1),
        ("Unseen", None),
        *[("Lost", None)] * 5,
    ]
    films = [
        ("Four", "Few"),
        ("Lost", "Aa"),
        ("Four", "Top"),
        ("Best", "Top"),
        ("Best", "Top"),
    ]
    films += [
        (title, director)
        for title in ("Four", "Unseen")
        for director in (None, "b", "C")
    ]
    tables = catalog("primary_title", titles) | {
        "regional_films": make_records("title director", films)
    }
    expected = [
        ("Top", 6.8, 5),
        ("C", 6.0, 5),
        ("b", 6.0, 5),
        (None, 6.0, 5),
        ("Aa", None, 5),
    ]
    assert_rows(run("rating_by_director", **tables), expected, ordered=True)


def test_rating_by_actress(run):
    titles = [
        ("Dawn", 9, 1),
        ("Dawn", 6, 2),
        ("Dawn", None),
        ("Dusk", 8, 4),
        ("Noon", None),
    ]
    debuts = [
        *[("Ana Bell Cole", "Dawn")] * 2,
        ("Eva", "Dusk"),
        ("Ida", "Noon"),
        ("Uma", "Night"),
    ]
    report_df = run(
        "rating_by_actress",
        **catalog("primary_title", [*titles, ("Night", 5, 5)]),
        regional_films=make_records(
            "title", [("Dawn",), ("Dawn",), ("Dusk",), ("Noon",)]
        ),
        regional_performers=make_records(
            "full_name debut_title", debuts, file_name="actresses"
        ),
    )
    expected = [("Eva", MISSING, "Dusk", 8.0, 4), ("Ana", "Bell", "Dawn", 7.5, 3)]
    assert_rows(report_df, expected, ordered=True)


def test_longest_series(run):
    parents = ["t0"] * 10 + ["t2"] * 11 + ["t1"] * 11 + ["t3"] * 12 + ["unknown"] * 13
    episodes = [(f"t{index}", parent) for index, parent in enumerate(parents)] + [
        ("gone", "t0")
    ]
    episodes = make_records("tconst parent_tconst", episodes)
    report_df = run(
        "longest_series", **catalog("", [(None,)] * 60), title_episode=episodes
    )
    assert_rows(report_df, [("t3", 12), ("t1", 11), ("t2", 11)], ordered=True)


def test_top_rated_shorts(run):
    titles = [
        ("Short", 10, 1),
        *[("short", 5, 1)] * 10,
        ("short", 6, 1),
        ("short", None),
    ]
    report_df = run("top_rated_shorts", **catalog("title_type", titles)).select(
        "tconst"
    )
    assert_rows(
        report_df, [(f"t{n}",) for n in (11, 1, 10, 2, 3, 4, 5, 6, 7, 8)], ordered=True
    )


def test_director_first_year_and_prolific_directors(run):
    films = [
        ("Early", "A", 1930),
        ("Early", "B", 1999),
        ("b", "C", 1931),
        ("b", None, None),
    ]
    films += [
        (None, "D", 1940),
        ("Unknown", "E", 1950),
        ("Yearless", None, None),
        ("C", "F", 1),
    ]
    tables = {"regional_films": make_records("director title release_year", films)}
    expected_first_years = [(None, 1940), ("Unknown", 1950), ("b", 1931)]
    assert_rows(
        run("director_first_year", **tables), expected_first_years, ordered=True
    )
    expected_film_counts = [("Early", 2), ("C", 1), ("b", 1), ("Yearless", 0)]
    assert_rows(run("prolific_directors", **tables), expected_film_counts, ordered=True)


def test_actor_height_counts(run):
    heights = [(190,)] * 9 + [(180,)] * 10 + [(170,)] * 11 + [(None,)] * 12
    actors = make_records("height_in_cm", heights, file_name="actors")
    report_df = run("actor_height_counts", regional_performers=actors)
    assert_rows(report_df, [(180, 10), (170, 11)], ordered=True)


def test_most_reviewed_apps(run):
    records = [
        (1, "a", 99),
        (2, "a", None),
        (3, "c", 5),
        (4, "b", 5),
        (5, None, 50),
        (6, "d", 6),
    ]
    records = make_records("record_no id reviews_count", records, file_name="apps")
    report_df = run("most_reviewed_apps", store_records=records).select("id")
    assert_rows(report_df, [("d",), ("b",), ("c",), ("a",)], ordered=True)


STORE_RECORDS = make_records(
    "record_no batch_no file_name id app_id price reviews_count",
    [
        (1, 0, "apps", "old", None, None, 0),
        (2, 0, "pricing_plans", "free", "old", 0.0),
        (3, 0, "pricing_plans", "paid", "old", 3.0),
        (4, 1, "apps", "new"),
        (5, 1, "key_benefits", None, "new"),
    ],
)
CHILD_TABLE_COUNTS_TEMPLATE = "'apps_categories': 0, 'key_benefits': %d, 'pricing_plans': %d, 'pricing_plan_features': 0"
PEOPLE_TABLES = {
    "name_basics": make_records(
        "nconst primary_name death_year", [("a", None), ("b", "B", "1999")]
    ),
    "title_principals": make_records("nconst", [("a",), ("c",), ("c",), ("d",)]),
}
NODES = [(1, ["User"], "Ana", "u1"), (2,), (3,), (4,), (5, ["Amenity"], "Washer")]
EDGES = [(11, 1, 2), (12, 1, 3), (13, 2, 4), (14, 3, 4), (15, 4, 5), (16, 4, 6)]
GRAPH_RECORDS = make_records(
    "element_id node_labels node_name node_key",
    [*NODES, (6, ["Amenity"], "Dryer")],
    kind="node",
) + make_records("element_id src_id dst_id", EDGES, kind="edge")
EXPECTED_REPORTS = {
    "store_add_apps": f"Rows inserted: {{'apps': 1, {CHILD_TABLE_COUNTS_TEMPLATE % (1, 0)}}}",
    "store_halve_prices": "Plans updated: 1",
    "store_delete_apps": f"Rows deleted: {{'apps': 1, {CHILD_TABLE_COUNTS_TEMPLATE % (0, 2)}}}",
    "people_change_cycle": "Roster rows changed: {'inserted': 2, 'updated': 3, 'deleted': 1}",
    "graph_users_reaching_both": "First users by name who reach both: [('u1', 'Ana')]",
}


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_job_logs_summary(run, caplog, name):
    with caplog.at_level(logging.INFO, "martwright.plans"):
        run(
            name,
            store_records=STORE_RECORDS,
            lodging_graph=GRAPH_RECORDS,
            **PEOPLE_TABLES,
        )
    assert EXPECTED_REPORTS[name] in caplog.messages
