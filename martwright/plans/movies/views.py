"""The seven published reports, as Spark SQL views over the mart and the normalized tables.

Regional films join to the catalog on title, so duplicate titles cause fan-out. To avoid it, the
aggregate views pre-aggregate each side to one row per title, then combine the sums and counts.
"""

from string import Formatter

from pyspark.sql import DataFrame

from martwright.operators.ranking import MEAN_DECIMALS
from martwright.sources.warehouse import Layer

# SQL placeholders that refer to mart tables. All others refer to normalized tables.
MART_TABLES = ("title", "title_akas")

# Grouping by a struct forces Spark to reshuffle these aggregates for the downstream join. Adaptive
# query execution (AQE) needs that shuffle to split a skewed title shared by many films or debuts.
_RATINGS_BY_TITLE_NAME_SQL = """
    SELECT name.primary_title, count(*) AS titles, count(average_rating) AS rated,
           sum(average_rating) AS rating_sum, sum(num_votes) AS votes
    FROM (SELECT struct(primary_title) AS name, average_rating, num_votes FROM {title})
    GROUP BY name
"""

# rating_over_time emits every matching pair, so a join key with few rows on each side could still
# overload a task. Both sides are salted into blocks, and a task joins one block from each side.
_FILMS_PER_BLOCK = 100
_TITLES_PER_BLOCK = 1000

VIEWS = {
    "rating_by_type": """
        SELECT title_type, avg(average_rating) AS average_rating
        FROM {title}
        WHERE start_year > 1990
        GROUP BY title_type
    """,
    "rating_by_region": r"""
        WITH known AS (
            SELECT title_id, region_code, count(*) AS aliases
            FROM {title_akas}
            WHERE region_code != r'\N'
            GROUP BY title_id, region_code
        )
        SELECT region_code,
               sum(aliases * average_rating)
                   / sum(aliases) FILTER (WHERE average_rating IS NOT NULL) AS average_rating
        FROM known JOIN {title} ON tconst = title_id
        GROUP BY region_code
    """,
    "rating_by_genre": f"""
        WITH totals AS (
            SELECT genre_id, avg(average_rating) AS average_rating, sum(num_votes) AS num_votes
            FROM {{genre_join}} JOIN {{title}} USING (tconst)
            GROUP BY genre_id
        )
        SELECT genre, average_rating, num_votes
        FROM totals JOIN {{genre}} USING (genre_id)
        ORDER BY round(average_rating, {MEAN_DECIMALS}) DESC NULLS LAST, genre
    """,
    "rating_by_month": f"""
        WITH namesakes AS ({_RATINGS_BY_TITLE_NAME_SQL}),
        released AS (
            SELECT title, release_month, count(*) AS films
            FROM {{films}}
            WHERE release_month IS NOT NULL
            GROUP BY title, release_month
        )
        SELECT release_month,
               try_divide(sum(films * rating_sum), sum(films * rated)) AS average_rating,
               sum(films * votes) AS num_votes
        FROM released JOIN namesakes ON primary_title = title
        GROUP BY release_month
        ORDER BY release_month
    """,
    "rating_by_director": f"""
        WITH namesakes AS ({_RATINGS_BY_TITLE_NAME_SQL})
        SELECT director, try_divide(sum(rating_sum), sum(rated)) AS average_rating,
               sum(titles) AS num_movies
        FROM {{films}} JOIN namesakes ON primary_title = title
        GROUP BY director
        HAVING num_movies >= 5
        ORDER BY round(average_rating, {MEAN_DECIMALS}) DESC NULLS LAST, director NULLS LAST
        LIMIT 10
    """,
    "rating_by_actress": f"""
        WITH namesakes AS ({_RATINGS_BY_TITLE_NAME_SQL})
        SELECT first_name, last_name, primary_title,
               try_divide(rating_sum, rated) AS average_rating, votes AS num_votes
        FROM {{actresses}} JOIN namesakes ON primary_title = debut_title
        WHERE rated > 0
        ORDER BY round(average_rating, {MEAN_DECIMALS}) DESC, primary_title, first_name, last_name
    """,
    "rating_over_time": f"""
        WITH dated AS (SELECT * FROM {{films}} WHERE numerical_date IS NOT NULL),
        rated AS (
            SELECT tconst, primary_title AS title, average_rating, num_votes
            FROM {{title}}
            WHERE average_rating IS NOT NULL
        ),
        crowded AS (
            SELECT name.title, ceil(count_if(is_film) / {_FILMS_PER_BLOCK}) AS film_blocks,
                   ceil(count_if(NOT is_film) / {_TITLES_PER_BLOCK}) AS title_blocks
            FROM (
                SELECT struct(title) AS name, true AS is_film FROM dated
                UNION ALL SELECT struct(title), false FROM rated
            )
            GROUP BY name
            HAVING film_blocks * title_blocks > 1
        ),
        film_side AS (
            SELECT title, numerical_date, release_date,
                   pmod(xxhash64(director), coalesce(film_blocks, 1)) AS film_block,
                   explode(sequence(0, coalesce(title_blocks, 1) - 1)) AS title_block
            FROM dated LEFT JOIN crowded USING (title)
        ),
        title_side AS (
            SELECT title, average_rating, num_votes,
                   explode(sequence(0, coalesce(film_blocks, 1) - 1)) AS film_block,
                   pmod(xxhash64(tconst), coalesce(title_blocks, 1)) AS title_block
            FROM rated LEFT JOIN crowded USING (title)
        )
        SELECT numerical_date, release_date, average_rating, num_votes
        FROM film_side JOIN title_side USING (title, film_block, title_block)
    """,
}


def get_view_dependencies(view: str) -> set[str]:
    """Return the names of the tables that a view reads."""
    return {name for _, name, _, _ in Formatter().parse(VIEWS[view]) if name}


def publish(view: str, mart: Layer, normalized: Layer, reports: Layer) -> DataFrame:
    """Create or replace a report view in the ``reports`` layer and return it."""
    tables = {
        name: (mart if name in MART_TABLES else normalized).sql_name(name)
        for name in get_view_dependencies(view)
    }
    return reports.publish_view(view, VIEWS[view].format(**tables))
