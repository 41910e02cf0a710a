SELECT director, min(release_year) AS first_year
FROM regional_films
GROUP BY director
HAVING min(release_year) > 1930
ORDER BY director NULLS FIRST
LIMIT 10
