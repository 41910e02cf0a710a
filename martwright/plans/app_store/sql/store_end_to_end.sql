WITH first_load AS (FROM store_records WHERE batch_no = 0),
later AS (FROM store_records WHERE batch_no != 0),
faulty AS (
    SELECT app_id AS id
    FROM later ANTI JOIN (SELECT id AS category_id FROM first_load WHERE file_name = 'categories')
        USING (category_id)
    WHERE file_name = 'apps_categories' AND category_id IS NOT NULL
    UNION ALL
    SELECT app_id
    FROM store_records
    WHERE file_name = 'pricing_plans'
    QUALIFY batch_no != 0 AND (id IS NULL OR count(*) OVER (PARTITION BY id) > 1)
),
added AS (
    SELECT id FROM later WHERE file_name = 'apps' AND id IS NOT NULL GROUP BY id HAVING count(*) = 1
    EXCEPT SELECT id FROM first_load WHERE file_name = 'apps'
    EXCEPT SELECT id FROM faulty
),
stored AS (
    FROM first_load
    UNION ALL FROM later WHERE if(file_name = 'apps', id, app_id) IN (FROM added)
),
apps AS (
    SELECT id, rating, reviews_count
    FROM stored
    WHERE file_name = 'apps' AND id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY id) AND reviews_count IS DISTINCT FROM 0
),
recounted AS (
    SELECT app_id AS id, avg(stars) AS mean_stars, count(*) AS reviews
    FROM store_records
    WHERE file_name = 'reviews'
    GROUP BY app_id
    HAVING bool_or(batch_no != 0)
)
SELECT apps.id,
       if(reviews IS NULL, apps.rating, mean_stars) AS rating,
       coalesce(reviews, apps.reviews_count) AS reviews_count,
       count(*) FILTER (file_name = 'apps_categories') AS links,
       count(*) FILTER (file_name = 'key_benefits') AS benefits,
       count(*) FILTER (file_name = 'pricing_plans') AS plans,
       count(*) FILTER (file_name = 'pricing_plan_features') AS features,
       sum(if(price > 0, price / 2, price)) FILTER (file_name = 'pricing_plans') AS price_total
FROM apps LEFT JOIN recounted USING (id) LEFT JOIN stored ON stored.app_id = apps.id
GROUP BY ALL
