WITH plans AS (
    SELECT id, app_id, title, price
    FROM store_records
    WHERE file_name = 'pricing_plans' AND id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY id)
)
SELECT record_no, pricing_plan_id, feature, plans.price
FROM store_records JOIN plans ON plans.id = pricing_plan_id
WHERE file_name = 'pricing_plan_features' AND plans.price > 5
