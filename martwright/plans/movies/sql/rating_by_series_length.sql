WITH titles AS (
    SELECT *
    FROM title_basics JOIN title_crew USING (tconst) LEFT JOIN title_ratings USING (tconst)
),
episodes AS (
    SELECT parent_tconst, series.average_rating AS of_series, episode.average_rating AS of_episode,
           count(*) OVER (PARTITION BY parent_tconst) AS num_episodes,
           row_number() OVER (PARTITION BY parent_tconst) = 1 AS stands_for_series
    FROM title_episode
    JOIN titles AS episode USING (tconst)
    JOIN titles AS series ON series.tconst = parent_tconst
)
SELECT num_episodes, count(DISTINCT parent_tconst) AS series_count,
       avg(of_series) FILTER (stands_for_series) AS series_rating,
       avg(of_episode) AS episode_rating
FROM episodes
GROUP BY num_episodes
