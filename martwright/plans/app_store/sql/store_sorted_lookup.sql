WITH apps AS (
    SELECT id AS app_id, title, rating
    FROM store_records
    WHERE file_name = 'apps' AND id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY id)
),
reviews AS (
    SELECT record_no, app_id, author, stars, posted_at,
           author IS NOT DISTINCT FROM 'Quillo Vantry Goods' AS own_review
    FROM store_records
    WHERE file_name = 'reviews'
)
SELECT record_no, app_id, author, stars, posted_at, title, rating, own_review
FROM reviews JOIN apps USING (app_id)
WHERE rating >= 5 AND app_id IN (SELECT app_id FROM reviews WHERE own_review)
