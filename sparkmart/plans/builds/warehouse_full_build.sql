WITH sizes(model, row_count) AS (
    SELECT 'dim_patient', count(*) FROM contacts
    UNION ALL SELECT 'dim_doctor', count(*) FROM owners
    UNION ALL SELECT 'dim_stage', count(*) FROM raw_stages
    UNION ALL SELECT 'dim_product', count(*) FROM products
    UNION ALL SELECT 'fct_deal', count(*) FROM counted_deals
    UNION ALL SELECT 'fct_prescription', count(*) FROM prescriptions
    UNION ALL SELECT 'mrt_deals_funnel', count(*)
        FROM (SELECT DISTINCT stage_name, sort_order, probability, is_closed FROM raw_stages)
    UNION ALL SELECT 'mrt_patient_prescriptions', count(*) FROM contacts
    UNION ALL SELECT 'mrt_country_summary', count(*) FROM country_codes
)
SELECT model, if(model LIKE 'mrt%', 'gold', 'silver') AS layer,
    if(model = 'mrt_patient_prescriptions', 'mrt_patient_prescription', model) AS relation,
    row_count
FROM sizes
