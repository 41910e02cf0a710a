WITH titles AS (
    SELECT * FROM title_basics WHERE tconst IN (SELECT tconst FROM title_crew)
),
actresses AS (
    SELECT * FROM regional_performers WHERE file_name = 'actresses'
),
orphans (relationship, missing_key) AS (
    SELECT 'credit_person', nconst FROM title_principals ANTI JOIN name_basics USING (nconst)
    UNION ALL
    SELECT 'credit_title', tconst FROM title_principals ANTI JOIN titles USING (tconst)
    UNION ALL
    SELECT 'episode_title', tconst FROM title_episode ANTI JOIN titles USING (tconst)
    UNION ALL
    SELECT 'episode_parent', parent_tconst
    FROM title_episode ANTI JOIN titles ON titles.tconst = parent_tconst
    UNION ALL
    SELECT 'alias_title', title_id FROM title_akas ANTI JOIN titles ON tconst = title_id
    UNION ALL
    SELECT 'actress_debut', debut_title
    FROM actresses ANTI JOIN regional_films ON title = debut_title
)
SELECT relationship, missing_key, count(*) AS orphan_rows FROM orphans GROUP BY ALL
