SELECT tconst, akas.ordering AS alias_ordering, title AS alias_title, region_code, language_code,
       alias_types, alias_attributes, is_original_title,
       credits.ordering AS credit_ordering, nconst, category, job, character_names
FROM title_akas AS akas JOIN title_principals AS credits ON tconst = title_id
WHERE region_code = 'FR'
ORDER BY credit_ordering, tconst, alias_ordering
LIMIT 10
