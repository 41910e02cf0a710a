WITH apps AS (
    SELECT id, url, title, developer, developer_link, icon, rating, reviews_count
    FROM store_records
    WHERE file_name = 'apps' AND id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY id)
)
SELECT record_no, app_id, author, stars, posted_at,
       apps.title, apps.developer, apps.rating, apps.reviews_count
FROM store_records JOIN apps ON apps.id = app_id
WHERE file_name = 'reviews' AND author = 'Quillo Vantry Goods' AND apps.rating >= 5.0
