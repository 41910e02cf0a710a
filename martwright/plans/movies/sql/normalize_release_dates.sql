WITH films AS (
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
SELECT title, director, month_no AS release_month, release_date, numerical_date FROM dated
