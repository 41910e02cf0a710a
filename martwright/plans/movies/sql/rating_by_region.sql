WITH titles AS (
    SELECT *
    FROM title_basics JOIN title_crew USING (tconst) LEFT JOIN title_ratings USING (tconst)
)
SELECT region_code, avg(average_rating) AS average_rating
FROM title_akas JOIN titles ON tconst = title_id
WHERE region_code != '\N'
GROUP BY region_code
