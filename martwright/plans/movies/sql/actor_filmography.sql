SELECT DISTINCT nconst, primary_name, tconst, primary_title
FROM name_basics JOIN title_principals USING (nconst) JOIN title_basics USING (tconst)
WHERE category IN ('actor', 'actress')
