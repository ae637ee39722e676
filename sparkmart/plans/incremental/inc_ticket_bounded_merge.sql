WITH written AS (
    SELECT b.ticket_id, b.run_no, stage_id, created_at, resolved_at, updated_at
    FROM (SELECT DISTINCT ticket_id, run_no FROM ticket_log) b
    JOIN ticket_log t ON t.ticket_id = b.ticket_id AND t.run_no <= b.run_no
    QUALIFY row_number()
        OVER (PARTITION BY b.ticket_id, b.run_no ORDER BY updated_at DESC, loaded_at DESC) = 1
)
SELECT * FROM written w
WHERE NOT EXISTS (
    SELECT 1 FROM written later
    WHERE later.ticket_id = w.ticket_id AND later.run_no > w.run_no
        AND w.created_at >= if(later.run_no = 2, TIMESTAMP '2024-06-01', TIMESTAMP '2024-09-01')
)
