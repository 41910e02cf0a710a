SELECT product_id, creator, product_name, brands,
       row_number() OVER (ORDER BY product_name, product_id) AS sort_position
FROM food_products
WHERE brands = 'Tuvrel Farms' AND product_name IS NOT NULL
ORDER BY sort_position
