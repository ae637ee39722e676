WITH stored AS (
    SELECT * FROM deal_log taken
    WHERE updated_at > coalesce(
        (SELECT max(updated_at) FROM deal_log WHERE run_no < taken.run_no), '-infinity'
    )
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY updated_at DESC, loaded_at DESC) = 1
)
SELECT deal_id, if(s.deal_id IS NULL, 'added', 'updated') AS repair,
    s.updated_at AS old_updated_at, d.updated_at AS new_updated_at,
    s.stage_id AS old_stage_id, d.stage_id AS new_stage_id
FROM deals d LEFT JOIN stored s USING (deal_id)
WHERE s.updated_at IS DISTINCT FROM d.updated_at OR s.stage_id IS DISTINCT FROM d.stage_id
    OR s.close_date IS DISTINCT FROM d.close_date OR s.amount_text IS DISTINCT FROM d.amount_text
