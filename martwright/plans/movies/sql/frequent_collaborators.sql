WITH credits AS (
    SELECT DISTINCT tconst, nconst FROM title_principals
)
SELECT one.nconst AS first_nconst, other.nconst AS second_nconst, count(*) AS shared_titles
FROM credits AS one JOIN credits AS other USING (tconst)
WHERE one.nconst != other.nconst
GROUP BY ALL
HAVING count(*) >= 2
