WITH titles AS (
    SELECT *
    FROM title_basics JOIN title_crew USING (tconst) LEFT JOIN title_ratings USING (tconst)
),
debutantes AS (
    SELECT DISTINCT string_split(full_name, ' ') AS words, height_in_cm, debut_title
    FROM regional_performers
    WHERE file_name = 'actresses' AND debut_title IN (SELECT title FROM regional_films)
)
SELECT words[1] AS first_name, coalesce(words[2], '\N') AS last_name, primary_title,
       avg(average_rating) AS average_rating, sum(num_votes)::BIGINT AS num_votes
FROM debutantes JOIN titles ON primary_title = debut_title
WHERE titles.average_rating IS NOT NULL
GROUP BY words, height_in_cm, primary_title
ORDER BY round(avg(average_rating), 9) DESC, primary_title, first_name NULLS FIRST, last_name
