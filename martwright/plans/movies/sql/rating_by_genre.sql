WITH titles AS (
    SELECT *
    FROM title_basics JOIN title_crew USING (tconst) LEFT JOIN title_ratings USING (tconst)
),
pairs AS (
    SELECT unnest(string_split(genres, ',')) AS genre, * FROM titles
)
SELECT genre, avg(average_rating) AS average_rating, sum(num_votes)::BIGINT AS num_votes
FROM pairs
GROUP BY genre
ORDER BY round(avg(average_rating), 9) DESC NULLS LAST, genre
