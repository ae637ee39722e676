SELECT 'ignore' AS policy, contact_id, email, updated_at, 'success' AS last_run_status FROM contacts
UNION ALL
SELECT 'fail', contact_id, email, updated_at, 'error' FROM contact_log WHERE run_no < 3
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY updated_at DESC, loaded_at DESC) = 1
