WITH versions AS (
    SELECT DISTINCT contact_id, max(updated_at) AS valid_from
    FROM unnest(['2024-04-01', '2024-07-01', '2024-10-01', 'infinity']::TIMESTAMP[]) runs(run_at)
    JOIN contact_log ON loaded_at < run_at
    GROUP BY contact_id, run_at
)
SELECT deal_id, contact_id, created_at,
    max(valid_from) FILTER (valid_from <= created_at) AS old_valid_from,
    max(valid_from) AS new_valid_from
FROM deals JOIN versions USING (contact_id)
GROUP BY deal_id, contact_id, created_at
HAVING old_valid_from < new_valid_from
