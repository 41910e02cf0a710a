SELECT record_no, id, app_id, title, if(price > 0, price / 2, price) AS price
FROM store_records
WHERE file_name = 'pricing_plans'
