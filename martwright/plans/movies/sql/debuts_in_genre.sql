WITH actresses AS (
    SELECT * FROM regional_performers WHERE file_name = 'actresses'
)
SELECT regional_films.*, full_name, height_in_cm
FROM regional_films JOIN actresses ON debut_title = title
WHERE genre = 'social'
ORDER BY release_year, title, director, full_name, height_in_cm,
         release_month, release_day, cast_list
LIMIT 10
