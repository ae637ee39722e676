-- The mark before a run is the newest edit of all earlier loads.
SELECT md5(contact_id::VARCHAR) AS contact_key, contact_id, email, updated_at, run_no
FROM contact_log taken
WHERE updated_at > coalesce(
    (SELECT max(updated_at) FROM contact_log WHERE run_no < taken.run_no), '-infinity'
)
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY updated_at DESC, loaded_at DESC) = 1
