WITH ids(model, column_name, id) AS (
    SELECT 'stg_contacts', 'contact_id', id FROM raw_contacts
    UNION ALL SELECT 'stg_deals', 'deal_id', deal_id FROM raw_deals
    UNION ALL SELECT 'stg_prescriptions', 'prescription_id', prescription_id FROM raw_prescriptions
    UNION ALL SELECT 'stg_owners', 'owner_id', owner_id FROM raw_owners
    UNION ALL SELECT 'stg_products', 'product_id', product_id FROM raw_products
    UNION ALL SELECT 'stg_stages', 'pipeline_stage_id', stage_id FROM raw_stages
),
keys(model, column_name) AS (
    VALUES ('stg_contacts', 'contact_id'), ('stg_deals', 'deal_id'),
        ('stg_prescriptions', 'prescription_id'), ('stg_owners', 'owner_id'),
        ('stg_products', 'product_id'), ('stg_stages', 'pipeline_stage_id')
),
counted AS (
    SELECT * FROM keys
    LEFT JOIN (SELECT *, count(*) AS n FROM ids GROUP BY ALL) USING (model, column_name)
),
results(model, column_name, test, failures) AS (
    SELECT model, column_name, 'not_null', coalesce(max(n) FILTER (id IS NULL), 0)
    FROM counted GROUP BY ALL
    UNION ALL SELECT model, column_name, 'unique', count(id) FILTER (n > 1)
    FROM counted GROUP BY ALL
    UNION ALL SELECT 'stg_contacts', 'email', 'not_null', count(*) - count(email) FROM raw_contacts
    UNION ALL
    SELECT 'stg_contacts', 'country_code', 'not_null', count(*) - count(country_code)
    FROM raw_contacts
)
SELECT *, if(failures = 0, 'pass', 'warn') AS status FROM results
