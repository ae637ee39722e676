WITH windows AS (
    SELECT run_no, coalesce(
        (SELECT max(updated_at) FROM deal_log WHERE run_no < r.run_no) - INTERVAL 72 HOUR,
        '-infinity'
    ) AS window_start
    FROM load_runs r
)
SELECT deal_id, stage_id, amount, close_date, updated_at, loaded_at
FROM windows w JOIN deal_log d ON d.run_no <= w.run_no AND updated_at >= window_start
QUALIFY row_number()
    OVER (PARTITION BY deal_id ORDER BY w.run_no DESC, updated_at DESC, loaded_at DESC) = 1
