WITH states AS (
    SELECT d.*, r.run_no AS seen_in FROM load_runs r JOIN deal_log d ON d.run_no <= r.run_no
    QUALIFY row_number()
        OVER (PARTITION BY r.run_no, deal_id ORDER BY updated_at DESC, loaded_at DESC) = 1
)
SELECT md5(deal_id::VARCHAR) AS deal_key, deal_id, deal_name, amount, close_date, updated_at
FROM states
WHERE seen_in = 1 OR close_date >= DATE '2024-01-01'
QUALIFY seen_in = max(seen_in) OVER (PARTITION BY deal_id)
