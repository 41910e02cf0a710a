WITH apps AS (
    SELECT id, url, title, developer, developer_link, icon, rating, reviews_count
    FROM store_records
    WHERE file_name = 'apps' AND id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY id)
),
totals AS (
    SELECT app_id, avg(stars) AS mean_stars, count(*) AS reviews
    FROM store_records
    WHERE file_name = 'reviews'
    GROUP BY app_id
    HAVING bool_or(batch_no != 0)
)
SELECT id, title,
       if(app_id IS NULL, rating, mean_stars) AS rating,
       if(app_id IS NULL, reviews_count, reviews) AS reviews_count,
       app_id IS NOT NULL AS refreshed
FROM apps LEFT JOIN totals ON app_id = id
