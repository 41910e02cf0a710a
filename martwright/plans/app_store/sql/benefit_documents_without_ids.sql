WITH apps AS (
    SELECT id, url, title, developer, developer_link, icon, rating, reviews_count
    FROM store_records
    WHERE file_name = 'apps' AND id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY id)
),
app_copies AS (
    SELECT id AS app_id, apps AS app FROM apps
)
SELECT record_no, app_id, title, description, app
FROM store_records LEFT JOIN app_copies USING (app_id)
WHERE file_name = 'key_benefits'
