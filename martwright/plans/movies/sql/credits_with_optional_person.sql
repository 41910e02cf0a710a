SELECT tconst, ordering, credits.nconst, category, primary_name,
       people.nconst IS NOT NULL AS person_found
FROM name_basics AS people RIGHT JOIN title_principals AS credits ON people.nconst = credits.nconst
