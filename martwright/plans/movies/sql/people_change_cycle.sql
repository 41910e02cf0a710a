WITH inserted AS (
    SELECT nconst, primary_name, death_year FROM name_basics
    UNION ALL
    SELECT DISTINCT nconst, NULL, NULL FROM title_principals ANTI JOIN name_basics USING (nconst)
)
SELECT *, CASE WHEN primary_name IS NULL THEN TIMESTAMP '2021-02-02 04:22:40' END AS last_update
FROM inserted
WHERE death_year IS NULL OR death_year = '\N'
