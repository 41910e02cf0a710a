WITH actors AS (
    SELECT * FROM regional_performers WHERE file_name = 'actors'
),
actresses AS (
    SELECT * FROM regional_performers WHERE file_name = 'actresses'
),
counted (table_name, key_1, key_2, occurrences, key_json) AS (
    SELECT 'title_basics', tconst, NULL, count(*),
           json_object('tconst', tconst)
    FROM title_basics
    GROUP BY tconst
    UNION ALL
    SELECT 'name_basics', nconst, NULL, count(*),
           json_object('nconst', nconst)
    FROM name_basics
    GROUP BY nconst
    UNION ALL
    SELECT 'title_episode', tconst, parent_tconst::VARCHAR, count(*),
           json_object('tconst', tconst, 'parent_tconst', parent_tconst)
    FROM title_episode
    GROUP BY tconst, parent_tconst
    UNION ALL
    SELECT 'title_akas', title_id, ordering::VARCHAR, count(*),
           json_object('title_id', title_id, 'ordering', ordering)
    FROM title_akas
    GROUP BY title_id, ordering
    UNION ALL
    SELECT 'title_principals', nconst, tconst::VARCHAR, count(*),
           json_object('nconst', nconst, 'tconst', tconst)
    FROM title_principals
    GROUP BY nconst, tconst
    UNION ALL
    SELECT 'regional_films', title, director::VARCHAR, count(*),
           json_object('title', title, 'director', director)
    FROM regional_films
    GROUP BY title, director
    UNION ALL
    SELECT 'actors', full_name, NULL, count(*),
           json_object('full_name', full_name)
    FROM actors
    GROUP BY full_name
    UNION ALL
    SELECT 'actresses', full_name, NULL, count(*),
           json_object('full_name', full_name)
    FROM actresses
    GROUP BY full_name
)
SELECT * REPLACE (key_json::VARCHAR AS key_json) FROM counted WHERE occurrences > 1
