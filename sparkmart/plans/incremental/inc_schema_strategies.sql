WITH loaded AS (
    SELECT ticket_id, updated_at, priority, owner_id, run_no = 3 AS is_new,
        bool_or(run_no = 3) OVER (PARTITION BY ticket_id) AS ticket_is_named,
        bool_or(run_no = 3) OVER (PARTITION BY updated_at::DATE) AS day_is_named
    FROM ticket_log
)
SELECT 'append' AS strategy, ticket_id, updated_at, if(is_new, NULL, priority) AS priority,
    if(is_new, owner_id, NULL) AS owner_id, if(is_new, 2, 1) AS run_no,
    true AS has_priority, true AS has_owner_id
FROM loaded
UNION ALL
SELECT 'delete_insert', ticket_id, updated_at, if(is_new, NULL, priority), NULL, if(is_new, 2, 1),
    true, false
FROM loaded WHERE is_new OR NOT ticket_is_named
UNION ALL
SELECT 'partition_overwrite', ticket_id, updated_at, NULL, if(day_is_named, owner_id, NULL),
    if(day_is_named, 2, 1), false, true
FROM loaded
