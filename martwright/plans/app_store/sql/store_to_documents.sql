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
plans AS (
    SELECT id, app_id, title, price
    FROM store_records
    WHERE file_name = 'pricing_plans' AND id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY id)
),
links AS (
    SELECT record_no, app_id, category_id FROM store_records WHERE file_name = 'apps_categories'
),
unkeyed (collection_name) AS (
    VALUES ('reviews'), ('key_benefits'), ('pricing_plan_features')
)
SELECT collection_name, count(record_no) AS document_count, count(apps.id) AS nested_apps,
       count(plans.id) FILTER (collection_name = 'pricing_plan_features') AS nested_plans
FROM unkeyed
LEFT JOIN store_records AS line ON file_name = collection_name
LEFT JOIN apps ON apps.id = line.app_id
LEFT JOIN plans ON plans.id = line.pricing_plan_id
GROUP BY collection_name
UNION ALL
SELECT 'apps', count(*), 0, 0 FROM apps
UNION ALL
SELECT 'pricing_plans', count(*), count(apps.id), 0 FROM plans LEFT JOIN apps ON apps.id = app_id
UNION ALL
SELECT 'categories', (SELECT count(*) FROM categories), count(DISTINCT [category_id, app_id]), 0
FROM links JOIN categories ON categories.id = category_id JOIN apps ON apps.id = app_id
