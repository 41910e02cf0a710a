WITH titles AS (
    SELECT * FROM title_basics WHERE tconst IN (SELECT tconst FROM title_crew)
)
SELECT *
FROM title_episode
WHERE tconst IN (SELECT tconst FROM titles) AND parent_tconst IN (SELECT tconst FROM titles)
