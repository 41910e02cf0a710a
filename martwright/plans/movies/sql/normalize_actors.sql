SELECT string_split(full_name, ' ')[1] AS first_name,
       coalesce(string_split(full_name, ' ')[2], '\N') AS last_name,
       height_in_cm
FROM regional_performers
WHERE file_name = 'actors'
