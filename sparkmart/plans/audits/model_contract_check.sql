WITH found(column_name, violation, failing_rows) AS (
    SELECT 'lifecycle_stage', 'missing', NULL
    UNION ALL SELECT 'updated_at', 'extra', NULL
    UNION ALL SELECT 'created_at', 'wrong_type', NULL
    UNION ALL SELECT 'contact_id', 'null_values', count(*) - count(contact_id) FROM contacts
    UNION ALL SELECT 'email', 'null_values', count(*) - count(email) FROM contacts
    UNION ALL SELECT 'created_at', 'null_values', count(*) - count(created_at) FROM contacts
    UNION ALL
    SELECT 'country_code', 'too_long', count(*) FROM contacts WHERE length(country_code) > 2
)
SELECT * FROM found WHERE failing_rows IS DISTINCT FROM 0
