WITH titles AS (
    SELECT *
    FROM title_basics JOIN title_crew USING (tconst) LEFT JOIN title_ratings USING (tconst)
)
SELECT tconst, original_title, title_type, average_rating
FROM titles AS own
WHERE average_rating
      - (SELECT avg(average_rating) FROM titles WHERE title_type = own.title_type) > 1e-9
ORDER BY title_type, tconst
