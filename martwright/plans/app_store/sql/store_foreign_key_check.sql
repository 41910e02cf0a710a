WITH declared (constraint_name, child, parent) AS (
    VALUES ('fk_apps', 'apps_categories', 'apps'),
           ('fk_categories', 'apps_categories', 'categories'),
           ('fk_app_benefits', 'key_benefits', 'apps'),
           ('fk_app_pricing', 'pricing_plans', 'apps'),
           ('fk_app_reviews', 'reviews', 'apps')
),
lines AS (
    SELECT constraint_name, parent, record_no, if(parent = 'apps', app_id, category_id) AS target
    FROM declared LEFT JOIN store_records ON file_name = child
),
judged AS (
    SELECT *, target IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM store_records WHERE file_name = parent AND id = target
           ) AS violates
    FROM lines
)
SELECT constraint_name, count(record_no) AS child_rows,
       count(record_no) - count(target) AS null_keys,
       count(*) FILTER (violates) AS violations,
       count(DISTINCT target) FILTER (violates) AS missing_keys,
       NOT bool_or(violates) AS holds
FROM judged
GROUP BY constraint_name
