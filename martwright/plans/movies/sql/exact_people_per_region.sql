SELECT region_code, count(DISTINCT nconst) AS people
FROM title_akas JOIN title_principals ON tconst = title_id
WHERE region_code != '\N'
GROUP BY region_code
