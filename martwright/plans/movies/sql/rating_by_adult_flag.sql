WITH titles AS (
    SELECT *
    FROM title_basics JOIN title_crew USING (tconst) LEFT JOIN title_ratings USING (tconst)
)
SELECT is_adult, avg(average_rating) AS average_rating, sum(num_votes)::BIGINT AS total_attention
FROM titles
WHERE regexp_full_match(start_year, '[0-9]{1,18}') AND try_cast(start_year AS BIGINT) > 2000
GROUP BY is_adult
