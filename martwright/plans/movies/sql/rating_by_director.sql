WITH titles AS (
    SELECT *
    FROM title_basics JOIN title_crew USING (tconst) LEFT JOIN title_ratings USING (tconst)
),
films AS (
    SELECT *
    FROM regional_films
    QUALIFY row_number() OVER (
        PARTITION BY title, director
        ORDER BY release_year, release_month, release_day, genre, cast_list
    ) = 1
)
SELECT director, avg(average_rating) AS average_rating, count(*) AS num_movies
FROM films JOIN titles ON primary_title = title
GROUP BY director
HAVING count(*) >= 5
ORDER BY round(avg(average_rating), 9) DESC NULLS LAST, director NULLS LAST
LIMIT 10
