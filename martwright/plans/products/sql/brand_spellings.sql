WITH named AS (
    SELECT DISTINCT product_id, unnest(string_split(brands, ',')) AS spelling FROM food_products
),
counted AS (
    SELECT spelling, count(*) AS product_count,
           trim(regexp_replace(strip_accents(lower(spelling)), '[\s\v\pZ]+', ' ', 'g')) AS name
    FROM named
    WHERE spelling != '\N'
    GROUP BY spelling
)
SELECT spelling,
       first_value(spelling) OVER (PARTITION BY name ORDER BY product_count DESC, spelling) AS brand,
       product_count
FROM counted
WHERE name != ''
