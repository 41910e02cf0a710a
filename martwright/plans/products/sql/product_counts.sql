SELECT count(*) AS product_count, count(*) FILTER (packaging = 'Plastic') AS plastic_count
FROM food_products
