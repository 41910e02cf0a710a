WITH actresses AS (
    SELECT * FROM regional_performers WHERE file_name = 'actresses'
)
SELECT full_name, count(*) AS film_count
FROM regional_films JOIN actresses ON debut_title = title
GROUP BY full_name
ORDER BY film_count DESC, full_name NULLS LAST
LIMIT 10
