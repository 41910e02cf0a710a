SELECT product_id, code, product_name, brands, creator
FROM food_products
WHERE code IS NULL OR product_name IS NULL OR brands IS NULL
