SELECT product_id, product_name, brands
FROM food_products
WHERE brands IN ('z&z''s', 'vorzik', 'Vorzik', 'olmeo', 'glimchew')
ORDER BY product_name NULLS FIRST, product_id
LIMIT 5
