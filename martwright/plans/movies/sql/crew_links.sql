WITH listed (crew_role, nconst, tconst) AS (
    SELECT 'director', unnest(string_split(directors, ',')), tconst FROM title_crew
    UNION
    SELECT 'writer', unnest(string_split(writers, ',')), tconst FROM title_crew
)
SELECT crew_role, nconst, tconst
FROM listed JOIN title_basics USING (tconst) JOIN name_basics USING (nconst)
WHERE nconst NOT IN ('', '\N')
