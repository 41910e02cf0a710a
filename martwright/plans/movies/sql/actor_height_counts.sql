SELECT height_in_cm, count(*) AS actor_count
FROM regional_performers
WHERE file_name = 'actors' AND height_in_cm IS NOT NULL
GROUP BY height_in_cm
HAVING count(*) >= 10
ORDER BY height_in_cm DESC
LIMIT 10
