WITH lines AS (
    SELECT *, if(file_name = 'apps', id, app_id) AS app
    FROM store_records
    WHERE file_name IN (
        'apps', 'apps_categories', 'key_benefits', 'pricing_plans', 'pricing_plan_features'
    )
),
offered AS (
    SELECT app, file_name,
           CASE file_name
               WHEN 'apps' THEN EXISTS (
                   SELECT 1 FROM lines WHERE file_name = 'apps' AND batch_no = 0 AND id = line.id
               )
               WHEN 'apps_categories' THEN category_id IS NOT NULL AND NOT EXISTS (
                   SELECT 1 FROM store_records
                   WHERE file_name = 'categories' AND batch_no = 0 AND id = line.category_id
               )
               WHEN 'pricing_plans' THEN 1 != (
                   SELECT count(*) FROM lines WHERE file_name = 'pricing_plans' AND id = line.id
               )
               ELSE false
           END AS faulty
    FROM lines AS line
    WHERE batch_no != 0 AND app IS NOT NULL
),
verdicts AS (
    SELECT app, count(*) FILTER (file_name = 'apps') = 1 AND NOT bool_or(faulty) AS accepted
    FROM offered
    GROUP BY app
),
outcome AS (
    SELECT app, accepted, if(accepted OR batch_no = 0, file_name, NULL) AS stored_in
    FROM verdicts JOIN lines USING (app)
)
SELECT app AS app_id, accepted,
       count(*) FILTER (stored_in = 'apps_categories') AS links,
       count(*) FILTER (stored_in = 'key_benefits') AS benefits,
       count(*) FILTER (stored_in = 'pricing_plans') AS plans,
       count(*) FILTER (stored_in = 'pricing_plan_features') AS features
FROM outcome
GROUP BY app, accepted
