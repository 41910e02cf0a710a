WITH titles AS (
    SELECT *
    FROM title_basics JOIN title_crew USING (tconst) LEFT JOIN title_ratings USING (tconst)
),
roles (credit_role, nconst, tconst) AS (
    SELECT 'director', unnest(string_split(directors, ',')), tconst FROM title_crew
    UNION
    SELECT 'writer', unnest(string_split(writers, ',')), tconst FROM title_crew
    UNION
    SELECT 'cast', nconst, tconst FROM title_principals WHERE category IN ('actor', 'actress')
)
SELECT nconst, credit_role, primary_name, count(*) AS title_count,
       avg(average_rating) AS average_rating, sum(num_votes)::BIGINT AS num_votes
FROM roles JOIN titles USING (tconst) JOIN name_basics USING (nconst)
WHERE titles.average_rating IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 5
