WITH tested(model, column_name, record_id, value) AS (
    SELECT 'dim_patient', 'email', contact_id, email FROM contacts
    UNION ALL SELECT 'dim_patient', 'country_code', contact_id, country_code FROM contacts
    UNION ALL SELECT 'dim_doctor', 'email', owner_id, email FROM owners
)
SELECT * FROM tested
WHERE NOT CASE column_name
    WHEN 'email' THEN regexp_full_match(value, '[A-Za-z0-9._+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+')
    ELSE regexp_full_match(value, '[A-Z0-9]{2}') END
