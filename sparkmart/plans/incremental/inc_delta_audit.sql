WITH states AS (
    SELECT r.run_no, deal_id,
        {'stage': stage_id, 'close': close_date, 'amount': amount_text, 'at': updated_at} AS state,
        max(d.run_no) OVER (PARTITION BY r.run_no, deal_id) = r.run_no AS in_batch
    FROM load_runs r JOIN deal_log d ON d.run_no <= r.run_no
    QUALIFY row_number()
        OVER (PARTITION BY r.run_no, deal_id ORDER BY updated_at DESC, loaded_at DESC) = 1
),
steps AS (
    SELECT *, lag(state) OVER (PARTITION BY deal_id ORDER BY run_no) AS stored FROM states
)
SELECT r.run_no, (SELECT count(*) FROM deal_log WHERE run_no = r.run_no) AS rows_read,
    count(deal_id) FILTER (stored IS NULL) AS inserted,
    count(deal_id) FILTER (stored IS NOT NULL AND stored IS DISTINCT FROM state) AS updated,
    count(deal_id) FILTER (in_batch AND stored IS NOT DISTINCT FROM state) AS unchanged,
    count(deal_id) FILTER (NOT in_batch) AS untouched,
    count(deal_id) AS target_rows
FROM load_runs r LEFT JOIN steps USING (run_no)
GROUP BY r.run_no
