SELECT average_rating,
       (try_cast(start_year AS INT) - 2000) / 10 AS decades,
       ln(1 + greatest(num_votes, 0)) AS log_votes,
       (SELECT count(DISTINCT region_code) FROM title_akas
        WHERE title_id = basics.tconst AND region_code != '\N') AS regions,
       (SELECT count(DISTINCT nconst) FROM title_principals WHERE tconst = basics.tconst) AS people,
       ln(1 + (SELECT count(*) FROM title_episode WHERE parent_tconst = basics.tconst))
           AS log_episodes,
       (title_type IS NOT DISTINCT FROM 'tvEpisode')::INT AS is_episode
FROM title_basics AS basics JOIN title_crew USING (tconst) JOIN title_ratings USING (tconst)
WHERE regexp_full_match(start_year, '[0-9]{4}')
