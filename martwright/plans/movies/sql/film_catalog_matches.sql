WITH titles AS (
    SELECT * FROM title_basics WHERE tconst IN (SELECT tconst FROM title_crew)
),
films AS (
    SELECT *
    FROM regional_films
    QUALIFY row_number() OVER (
        PARTITION BY title, director
        ORDER BY release_year, release_month, release_day, genre, cast_list
    ) = 1
),
matched AS (
    SELECT (SELECT count(*) FROM titles WHERE primary_title = title) AS catalog_matches FROM films
)
SELECT catalog_matches, count(*) AS film_count
FROM matched
GROUP BY catalog_matches
ORDER BY catalog_matches
