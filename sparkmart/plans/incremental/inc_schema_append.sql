WITH first_run AS (
    SELECT contact_id, last_name FROM contact_log WHERE run_no < 3
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY updated_at DESC, loaded_at DESC) = 1
)
SELECT contact_id, first_run.last_name, email, updated_at,
    CASE WHEN contact_id IN (SELECT contact_id FROM contact_log WHERE run_no = 3)
        THEN country_code END AS country_code
FROM contacts LEFT JOIN first_run USING (contact_id)
