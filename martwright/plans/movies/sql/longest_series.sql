WITH titles AS (
    SELECT * FROM title_basics WHERE tconst IN (SELECT tconst FROM title_crew)
)
SELECT parent_tconst, count(*) AS num_episodes
FROM title_episode
WHERE tconst IN (SELECT tconst FROM titles) AND parent_tconst IN (SELECT tconst FROM titles)
GROUP BY parent_tconst
HAVING count(*) > 10
ORDER BY num_episodes DESC, parent_tconst
LIMIT 10
