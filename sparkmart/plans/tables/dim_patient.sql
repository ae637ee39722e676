SELECT md5(contact_id::VARCHAR) AS patient_key, * EXCLUDE (loaded_at, run_no) FROM contacts
