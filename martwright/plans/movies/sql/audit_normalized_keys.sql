WITH performers AS (
    FROM regional_performers WHERE file_name = 'actors'
    UNION ALL
    SELECT DISTINCT * FROM regional_performers
    WHERE file_name = 'actresses' AND debut_title IN (SELECT title FROM regional_films)
),
keyed AS (
    SELECT file_name AS table_name, string_split(full_name, ' ')[1] AS key_1,
           coalesce(string_split(full_name, ' ')[2], '\N') AS key_2
    FROM performers
    UNION ALL
    SELECT 'genre_join', unnest(string_split(genres, ',')), tconst
    FROM title_basics SEMI JOIN title_crew USING (tconst)
)
SELECT *, count(*) AS occurrences FROM keyed GROUP BY ALL HAVING occurrences > 1
