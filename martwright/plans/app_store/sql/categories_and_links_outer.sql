WITH categories AS (
    SELECT id, title
    FROM store_records
    WHERE file_name = 'categories' AND id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY id)
),
links AS (
    SELECT record_no, app_id, category_id FROM store_records WHERE file_name = 'apps_categories'
)
SELECT id AS category_id, title AS category_title,
       record_no AS link_record_no, links.category_id AS link_category_id, app_id
FROM categories FULL JOIN links ON id = links.category_id
