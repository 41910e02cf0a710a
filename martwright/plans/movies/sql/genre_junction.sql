WITH titles AS (
    SELECT * FROM title_basics WHERE tconst IN (SELECT tconst FROM title_crew)
),
pairs AS (
    SELECT unnest(string_split(genres, ',')) AS genre, * FROM titles
)
SELECT sha1(genre) AS genre_id, tconst FROM pairs
