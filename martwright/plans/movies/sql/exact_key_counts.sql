SELECT 'credit_pair' AS key_name, count(*) AS row_count,
       count(DISTINCT (nconst, tconst)) AS distinct_keys
FROM title_principals
UNION ALL SELECT 'credit_person', count(*), count(DISTINCT nconst) FROM title_principals
UNION ALL SELECT 'credit_title', count(*), count(DISTINCT tconst) FROM title_principals
UNION ALL SELECT 'alias', count(*), count(DISTINCT (title_id, ordering)) FROM title_akas
UNION ALL SELECT 'series', count(*), count(DISTINCT parent_tconst) FROM title_episode
UNION ALL SELECT 'film', count(*), count(DISTINCT [title, director]) FROM regional_films
