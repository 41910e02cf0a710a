WITH apps AS (
    SELECT id, url, title, developer, developer_link, icon, rating, reviews_count
    FROM store_records
    WHERE file_name = 'apps' AND id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY id)
),
lines AS (
    SELECT *, if(file_name = 'apps', id, app_id) AS app
    FROM store_records
    WHERE file_name IN (
        'apps', 'apps_categories', 'key_benefits', 'pricing_plans', 'pricing_plan_features'
    )
)
SELECT record_no, file_name, app AS app_id
FROM lines ANTI JOIN apps ON apps.id = app AND apps.reviews_count = 0
