WITH people AS (
    SELECT *, string_split(primary_name, ' ') AS words FROM name_basics
)
SELECT nconst, words[1] AS first_name,
       CASE WHEN len(words) > 1 THEN words[-1] ELSE '\N' END AS last_name,
       CASE WHEN birth_year = '\N' THEN 0
            WHEN regexp_full_match(birth_year, '[0-9]{1,18}') THEN birth_year::BIGINT END
           AS birth_year,
       CASE WHEN death_year = '\N' THEN 0
            WHEN regexp_full_match(death_year, '[0-9]{1,18}') THEN death_year::BIGINT END
           AS death_year
FROM people
