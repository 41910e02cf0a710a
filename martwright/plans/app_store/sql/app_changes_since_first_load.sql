WITH lines AS (
    SELECT * FROM store_records WHERE file_name = 'apps' AND id IS NOT NULL
),
loaded AS (
    SELECT * FROM lines
    WHERE batch_no = 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no DESC) = 1
),
latest AS (
    SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no DESC) = 1
),
compared AS (
    SELECT id,
           concat_ws(
               ',',
               if(loaded.url IS DISTINCT FROM latest.url, 'url', NULL),
               if(loaded.title IS DISTINCT FROM latest.title, 'title', NULL),
               if(loaded.developer IS DISTINCT FROM latest.developer, 'developer', NULL),
               if(loaded.developer_link IS DISTINCT FROM latest.developer_link,
                  'developer_link', NULL),
               if(loaded.icon IS DISTINCT FROM latest.icon, 'icon', NULL),
               if(loaded.rating IS DISTINCT FROM latest.rating, 'rating', NULL),
               if(loaded.reviews_count IS DISTINCT FROM latest.reviews_count, 'reviews_count', NULL)
           ) AS changed_columns
    FROM loaded JOIN latest USING (id)
)
SELECT id, 'updated' AS change, changed_columns FROM compared WHERE changed_columns != ''
UNION ALL
SELECT id, 'added', NULL FROM latest ANTI JOIN loaded USING (id)
