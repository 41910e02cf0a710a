SELECT *
FROM regional_films
QUALIFY row_number() OVER (
    PARTITION BY title, director
    ORDER BY release_year, release_month, release_day, genre, cast_list
) = 1
