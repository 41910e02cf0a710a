SELECT tconst, ordering, nconst, category, job, character_names,
       parent_tconst, season_number, episode_number
FROM title_principals JOIN title_episode USING (tconst)
WHERE category = 'actor'
ORDER BY ordering, tconst
LIMIT 10
