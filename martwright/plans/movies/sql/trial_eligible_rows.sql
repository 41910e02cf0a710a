WITH titles AS (
    SELECT *
    FROM title_basics JOIN title_crew USING (tconst) LEFT JOIN title_ratings USING (tconst)
),
films AS (
    SELECT *
    FROM regional_films
    QUALIFY row_number() OVER (
        PARTITION BY title, director
        ORDER BY release_year, release_month, release_day, genre, cast_list
    ) = 1
),
actors AS (
    SELECT * FROM regional_performers WHERE file_name = 'actors'
)
SELECT 'people' AS job_name, count(*) AS eligible_rows FROM name_basics
UNION ALL SELECT 'actors', count(*) FROM actors
UNION ALL SELECT 'films', count(release_day) FROM films WHERE release_month IS NOT NULL
UNION ALL SELECT 'genres', count(average_rating) FROM titles
UNION ALL SELECT 'actresses', NULL
UNION ALL SELECT 'credits', NULL
