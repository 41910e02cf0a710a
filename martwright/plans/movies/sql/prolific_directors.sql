SELECT director, count(title) AS title_count
FROM regional_films
WHERE director != 'Unknown'
GROUP BY director
ORDER BY title_count DESC, director
LIMIT 10
