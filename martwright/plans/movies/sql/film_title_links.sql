WITH titles AS (
    SELECT *,
           CASE WHEN start_year = '\N' THEN 0
                WHEN regexp_full_match(start_year, '[0-9]{1,18}') THEN start_year::BIGINT
           END AS started
    FROM title_basics JOIN title_crew USING (tconst) LEFT JOIN title_ratings USING (tconst)
),
films AS (
    SELECT *, row_number() OVER (ORDER BY title, director) AS film
    FROM (
        SELECT title, director, min(release_year) AS release_year FROM regional_films GROUP BY ALL
    )
),
spellings AS (
    SELECT tconst, primary_title AS written, false AS by_alias FROM titles
    UNION ALL SELECT tconst, original_title, true FROM titles
    UNION ALL SELECT title_id, title, true FROM title_akas
),
loose AS (
    SELECT written,
           nullif(trim(regexp_replace(strip_accents(lower(written)), '[\s\v\pZ]+', ' ', 'g')), '')
               AS name
    FROM (SELECT written FROM spellings UNION SELECT title FROM films)
    WHERE written != '\N'
),
matches AS (
    SELECT film, tconst, title_type, num_votes,
           coalesce(list_position(['movie', 'tvMovie', 'video', 'short'], title_type), 9) AS kind,
           coalesce(started = release_year, false) AS same_year,
           bool_and(by_alias) AS by_alias
    FROM films
    JOIN loose AS own ON own.written = films.title
    JOIN loose AS other ON other.name = own.name
    JOIN spellings ON spellings.written = other.written
    JOIN titles USING (tconst)
    GROUP BY ALL
),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY film, kind, same_year) AS candidates
    FROM matches
    QUALIFY row_number() OVER (
        PARTITION BY film ORDER BY kind, same_year DESC, by_alias, num_votes DESC NULLS LAST, tconst
    ) = 1
)
SELECT title, director, tconst, title_type, coalesce(same_year, false) AS same_year, by_alias,
       coalesce(candidates, 0) AS candidates
FROM films LEFT JOIN winners USING (film)
