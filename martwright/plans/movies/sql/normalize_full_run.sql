WITH titles AS (
    SELECT * FROM title_basics WHERE tconst IN (SELECT tconst FROM title_crew)
),
pairs AS (
    SELECT unnest(string_split(genres, ',')) AS genre, * FROM titles
),
films AS (
    SELECT *
    FROM regional_films
    QUALIFY row_number() OVER (
        PARTITION BY title, director
        ORDER BY release_year, release_month, release_day, genre, cast_list
    ) = 1
),
debutantes AS (
    SELECT DISTINCT string_split(full_name, ' ') AS words, height_in_cm, debut_title
    FROM regional_performers
    WHERE file_name = 'actresses' AND debut_title IN (SELECT title FROM regional_films)
),
actors AS (
    SELECT string_split(full_name, ' ') AS words FROM regional_performers WHERE file_name = 'actors'
),
counts (table_name, row_count, distinct_keys) AS (
    SELECT 'people', count(*), count(DISTINCT nconst) FROM name_basics
    UNION ALL
    SELECT 'films', count(*), count(DISTINCT [title, director]) FROM films
    UNION ALL
    SELECT 'actors', count(*), count(DISTINCT [words[1], coalesce(words[2], '\N')]) FROM actors
    UNION ALL
    SELECT 'actresses', count(*), count(DISTINCT [words[1], coalesce(words[2], '\N')])
    FROM debutantes
    UNION ALL
    SELECT 'genre_join', count(*), count(DISTINCT [genre, tconst]) FROM pairs
    UNION ALL
    SELECT 'genre', count(DISTINCT genre), count(DISTINCT genre) FROM pairs
)
SELECT *, row_count = distinct_keys AS keys_unique FROM counts
