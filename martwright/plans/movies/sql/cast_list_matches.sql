WITH actors AS (
    SELECT * FROM regional_performers WHERE file_name = 'actors'
),
billed AS (
    SELECT title, director, trim(unnest(string_split(cast_list, ',')), ' ') AS actor_name
    FROM regional_films
)
SELECT DISTINCT billed.*
FROM billed JOIN actors ON trim(full_name, ' ') = actor_name
WHERE actor_name != ''
