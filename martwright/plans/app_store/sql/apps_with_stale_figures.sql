WITH apps AS (
    SELECT id, url, title, developer, developer_link, icon, rating, reviews_count
    FROM store_records
    WHERE file_name = 'apps' AND id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY id)
),
compared AS (
    SELECT apps.id, apps.title, apps.reviews_count, count(record_no) AS actual_count,
           apps.rating, avg(stars) AS actual_rating
    FROM apps LEFT JOIN store_records ON file_name = 'reviews' AND app_id = apps.id
    GROUP BY ALL
)
SELECT *
FROM compared
WHERE reviews_count IS DISTINCT FROM actual_count
   OR round(abs(rating - actual_rating), 9) > 0.05
   OR (rating IS NULL) != (actual_rating IS NULL)
