WITH titles AS (
    SELECT * FROM title_basics WHERE tconst IN (SELECT tconst FROM title_crew)
),
credits AS (
    SELECT tconst, ordering, nconst, category, job
    FROM title_principals
    QUALIFY row_number() OVER (PARTITION BY tconst, nconst ORDER BY ordering) = 1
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
),
actresses AS (
    SELECT * FROM regional_performers WHERE file_name = 'actresses'
),
counts (table_name, staged, deduplicated, kept) AS (
    SELECT 'title', count(*), count(*), (SELECT count(*) FROM titles) FROM title_basics
    UNION ALL
    SELECT 'name_basics', count(*), count(*), count(*) FROM name_basics
    UNION ALL
    SELECT 'principals', (SELECT count(*) FROM title_principals), count(*),
           count(*) FILTER (tconst IN (SELECT tconst FROM titles)
                            AND nconst IN (SELECT nconst FROM name_basics))
    FROM credits
    UNION ALL
    SELECT 'episode', count(*), count(*),
           count(*) FILTER (tconst IN (SELECT tconst FROM titles)
                            AND parent_tconst IN (SELECT tconst FROM titles))
    FROM title_episode
    UNION ALL
    SELECT 'title_akas', count(*), count(*),
           count(*) FILTER (title_id IN (SELECT tconst FROM titles))
    FROM title_akas
    UNION ALL
    SELECT 'films', (SELECT count(*) FROM regional_films), count(*), count(*) FROM films
    UNION ALL
    SELECT 'actors', count(*), count(*), count(*) FROM actors
    UNION ALL
    SELECT 'actresses', count(*), count(*),
           count(*) FILTER (debut_title IN (SELECT title FROM films))
    FROM actresses
)
SELECT table_name, staged AS staged_rows, staged - deduplicated AS duplicates_removed,
       deduplicated - kept AS orphans_removed, kept AS mart_rows
FROM counts
