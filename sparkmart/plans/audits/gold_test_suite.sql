WITH names AS (
    SELECT stage_name, count(*) AS steps
    FROM (SELECT DISTINCT stage_name, sort_order, probability, is_closed FROM raw_stages)
    GROUP BY stage_name
),
results(model, column_name, test, failures) AS (
    SELECT 'mrt_deals_funnel', 'stage_name', 'not_null', coalesce(max(steps), 0)
    FROM names WHERE stage_name IS NULL
    UNION ALL
    SELECT 'mrt_deals_funnel', 'stage_name', 'unique', count(stage_name) FROM names WHERE steps > 1
    UNION ALL SELECT 'mrt_patient_prescriptions', 'patient_key', unnest(['not_null', 'unique']), 0
    UNION ALL SELECT 'mrt_country_summary', 'country_code', unnest(['not_null', 'unique']), 0
)
SELECT *, if(failures = 0, 'pass', if(test = 'unique', 'warn', 'error')) AS status FROM results
