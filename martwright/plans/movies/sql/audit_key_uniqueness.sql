WITH actors AS (
    SELECT * FROM regional_performers WHERE file_name = 'actors'
),
actresses AS (
    SELECT * FROM regional_performers WHERE file_name = 'actresses'
),
counts (table_name, row_count, distinct_keys) AS (
    SELECT 'title', count(*), count(DISTINCT tconst) FROM title_basics
    UNION ALL SELECT 'name_basics', count(*), count(DISTINCT nconst) FROM name_basics
    UNION ALL SELECT 'principals', count(*), count(DISTINCT (nconst, tconst)) FROM title_principals
    UNION ALL SELECT 'episode', count(*), count(DISTINCT (tconst, parent_tconst)) FROM title_episode
    UNION ALL SELECT 'title_akas', count(*), count(DISTINCT (title_id, ordering)) FROM title_akas
    UNION ALL SELECT 'films', count(*), count(DISTINCT [title, director]) FROM regional_films
    UNION ALL SELECT 'actors', count(*), count(DISTINCT [full_name]) FROM actors
    UNION ALL SELECT 'actresses', count(*), count(DISTINCT [full_name]) FROM actresses
)
SELECT *, row_count = distinct_keys AS keys_unique FROM counts
