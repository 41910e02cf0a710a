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
),
nested AS (
    SELECT DISTINCT category_id, app_id, apps AS app FROM links JOIN apps ON apps.id = app_id
)
SELECT id AS category_id, title AS category_title, app_id, app,
       count(app_id) OVER (PARTITION BY id) AS app_count
FROM categories LEFT JOIN nested ON category_id = id
