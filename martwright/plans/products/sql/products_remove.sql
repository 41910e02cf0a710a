SELECT product_id, code, product_name, creator, brands
FROM food_products
WHERE creator IS DISTINCT FROM 'trial-account'
