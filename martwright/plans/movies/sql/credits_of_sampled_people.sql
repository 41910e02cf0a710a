WITH titles AS (
    SELECT * FROM title_basics WHERE tconst IN (SELECT tconst FROM title_crew)
),
credits AS (
    SELECT tconst, ordering, nconst, category, job
    FROM title_principals
    QUALIFY row_number() OVER (PARTITION BY tconst, nconst ORDER BY ordering) = 1
)
SELECT *
FROM credits
WHERE tconst IN (SELECT tconst FROM titles)
  AND nconst IN (SELECT nconst FROM name_basics ORDER BY sha1(nconst) LIMIT 500)
