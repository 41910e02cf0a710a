WITH apps AS (
    SELECT id, url, title, developer, developer_link, icon, rating, reviews_count
    FROM store_records
    WHERE file_name = 'apps' AND id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY id)
),
plans AS (
    SELECT id, app_id, title, price
    FROM store_records
    WHERE file_name = 'pricing_plans' AND id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY id)
),
app_copies AS (
    SELECT id AS app_id, apps AS app FROM apps
),
plan_copies AS (
    SELECT id AS pricing_plan_id, plans AS pricing_plan FROM plans
)
SELECT record_no, pricing_plan_id, app_id, feature, app, pricing_plan
FROM store_records
LEFT JOIN app_copies USING (app_id)
LEFT JOIN plan_copies USING (pricing_plan_id)
WHERE file_name = 'pricing_plan_features'
