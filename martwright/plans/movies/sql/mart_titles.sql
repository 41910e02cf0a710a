SELECT tconst, title_type, primary_title, original_title, is_adult,
       CASE WHEN start_year = '\N' THEN 0
            WHEN regexp_full_match(start_year, '[0-9]{1,18}') THEN start_year::BIGINT END
           AS start_year,
       CASE WHEN end_year = '\N' THEN 0
            WHEN regexp_full_match(end_year, '[0-9]{1,18}') THEN end_year::BIGINT END
           AS end_year,
       CASE WHEN runtime_minutes = '\N' THEN 0
            WHEN regexp_full_match(runtime_minutes, '[0-9]{1,18}') THEN runtime_minutes::BIGINT END
           AS runtime_minutes,
       genres, directors, writers, average_rating, num_votes
FROM title_basics JOIN title_crew USING (tconst) LEFT JOIN title_ratings USING (tconst)
