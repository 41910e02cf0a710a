WITH titles AS (
    SELECT *
    FROM title_basics JOIN title_crew USING (tconst) LEFT JOIN title_ratings USING (tconst)
)
SELECT title_type, avg(average_rating) AS average_rating
FROM titles
WHERE regexp_full_match(start_year, '[0-9]{1,18}') AND try_cast(start_year AS BIGINT) > 1990
GROUP BY title_type
