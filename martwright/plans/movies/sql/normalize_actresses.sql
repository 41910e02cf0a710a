WITH debutantes AS (
    SELECT DISTINCT string_split(full_name, ' ') AS words, height_in_cm, debut_title
    FROM regional_performers
    WHERE file_name = 'actresses' AND debut_title IN (SELECT title FROM regional_films)
)
SELECT words[1] AS first_name, coalesce(words[2], '\N') AS last_name, height_in_cm, debut_title
FROM debutantes
