SELECT nconst, primary_name,
       CASE WHEN birth_year = '\N' THEN 0
            WHEN regexp_full_match(birth_year, '[0-9]{1,18}') THEN birth_year::BIGINT END
           AS birth_year,
       CASE WHEN death_year = '\N' THEN 0
            WHEN regexp_full_match(death_year, '[0-9]{1,18}') THEN death_year::BIGINT END
           AS death_year,
       primary_profession, known_for_titles
FROM name_basics
