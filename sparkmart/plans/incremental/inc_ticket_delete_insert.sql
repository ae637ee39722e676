SELECT ticket_id, stage_id, priority, resolved_at, updated_at, loaded_at, run_no
FROM ticket_log
QUALIFY run_no = max(run_no) OVER (PARTITION BY ticket_id)
