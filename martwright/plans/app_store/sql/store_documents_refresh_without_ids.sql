WITH lines AS (
    SELECT id AS app_id, record_no, batch_no,
           struct_pack(id, url, title, developer, developer_link, icon, rating, reviews_count)
               AS app
    FROM store_records
    WHERE file_name = 'apps'
),
apps AS (
    SELECT app_id, arg_max(app, record_no) AS app,
           arg_max(app, record_no) FILTER (batch_no = 0) AS first_app
    FROM lines
    GROUP BY app_id
),
stored AS (
    SELECT record_no, file_name, batch_no, app_id
    FROM store_records
    WHERE file_name IN ('reviews', 'key_benefits', 'pricing_plan_features')
       OR record_no IN (
           SELECT max(record_no) FROM store_records
           WHERE file_name = 'pricing_plans' AND id IS NOT NULL
           GROUP BY id
       )
)
SELECT record_no, file_name AS collection_name, app_id, app,
       CASE WHEN batch_no != 0 THEN 'delivered'
            WHEN app IS DISTINCT FROM first_app THEN 'refreshed'
            ELSE 'kept'
       END AS change_kind
FROM stored LEFT JOIN apps USING (app_id)
