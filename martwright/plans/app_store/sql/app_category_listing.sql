WITH apps AS (
    SELECT id, url, title, developer, developer_link, icon, rating, reviews_count
    FROM store_records
    WHERE file_name = 'apps' AND id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY id)
),
categories AS (
    SELECT id, title
    FROM store_records
    WHERE file_name = 'categories' AND id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY id)
),
links AS (
    SELECT record_no, app_id, category_id FROM store_records WHERE file_name = 'apps_categories'
)
SELECT DISTINCT category_id, categories.title AS category_title,
       app_id, apps.title, developer, url, rating, reviews_count
FROM categories JOIN links ON categories.id = category_id JOIN apps ON apps.id = app_id
