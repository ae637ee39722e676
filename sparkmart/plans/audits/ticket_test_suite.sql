WITH results(column_name, test, failures, warn_above, error_above) AS (
    SELECT 'subject', 'not_null', count(*), 10::BIGINT, NULL::BIGINT
    FROM tickets WHERE subject IS NULL
    UNION ALL SELECT 'created_at', 'not_null', count(*), 10, 100
    FROM tickets WHERE created_at IS NULL
    UNION ALL SELECT 'contact_id', 'relationships', count(contact_id), 10, 100
    FROM tickets ANTI JOIN raw_contacts ON contact_id = id
    UNION ALL SELECT 'owner_id', 'relationships', count(owner_id), 10, 100
    FROM tickets ANTI JOIN raw_owners USING (owner_id)
    UNION ALL SELECT 'stage_id', 'relationships', count(stage_id), 0, 0
    FROM tickets ANTI JOIN raw_stages USING (stage_id)
    UNION ALL SELECT 'priority', 'accepted_values', count(*), 10, NULL
    FROM tickets WHERE priority NOT IN ('low', 'normal', 'high', 'urgent')
),
judged AS (
    SELECT *, CASE
        WHEN failures > error_above THEN 'error' WHEN failures > warn_above THEN 'warn' ELSE 'pass'
    END AS status
    FROM results
)
SELECT *, bool_and(status <> 'error') OVER () AS build_allowed FROM judged
