SELECT record_no, app_id, author, stars, posted_at,
       row_number() OVER (ORDER BY author NULLS FIRST, record_no) AS sort_position
FROM store_records
WHERE file_name = 'reviews'
