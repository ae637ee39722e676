SELECT contact_id, email, updated_at,
    CASE WHEN contact_id IN (SELECT contact_id FROM contact_log WHERE run_no = 3)
        THEN country_code END AS country_code
FROM contacts
