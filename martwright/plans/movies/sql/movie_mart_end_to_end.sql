WITH titles AS (
    SELECT *
    FROM title_basics JOIN title_crew USING (tconst) LEFT JOIN title_ratings USING (tconst)
),
pairs AS (
    SELECT unnest(string_split(genres, ',')) AS genre, * FROM titles
),
films AS (
    SELECT *
    FROM regional_films
    QUALIFY row_number() OVER (
        PARTITION BY title, director
        ORDER BY release_year, release_month, release_day, genre, cast_list
    ) = 1
),
dated AS (
    SELECT title, director,
           list_position(
               ['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'],
               release_month
           )::BIGINT AS month_no,
           CASE WHEN release_year BETWEEN 1 AND 9999
                THEN try(make_date(release_year, month_no, release_day)) END AS release_date,
           release_year * 365 + (month_no - 1) * 30 + release_day AS numerical_date
    FROM films
)
SELECT 'rating_by_type' AS view_name, title_type AS group_key, avg(average_rating) AS average_rating
FROM titles
WHERE regexp_full_match(start_year, '[0-9]{1,18}') AND try_cast(start_year AS BIGINT) > 1990
GROUP BY title_type
UNION ALL
SELECT 'rating_by_region', region_code, avg(average_rating)
FROM title_akas JOIN titles ON tconst = title_id
WHERE region_code != '\N'
GROUP BY region_code
UNION ALL
SELECT 'rating_by_genre', genre, avg(average_rating) FROM pairs GROUP BY genre
UNION ALL
SELECT 'rating_by_month', month_no::VARCHAR, avg(average_rating)
FROM dated JOIN titles ON primary_title = title
WHERE month_no IS NOT NULL
GROUP BY month_no
