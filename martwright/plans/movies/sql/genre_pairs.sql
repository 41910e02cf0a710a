WITH titles AS (
    SELECT * FROM title_basics WHERE tconst IN (SELECT tconst FROM title_crew)
)
SELECT unnest(string_split(genres, ',')) AS genre, tconst FROM titles
