WITH december AS (SELECT DATE '2024-12-01' + unnest(range(31))::INT AS snapshot_date)
SELECT md5(length(deal_id::VARCHAR) || ':' || deal_id || '|10:' || snapshot_date) AS fct_deal_key,
    deal_id, snapshot_date, stage_id, amount, close_date
FROM december JOIN deal_edits ON updated_at < (snapshot_date + 1)::TIMESTAMP
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY snapshot_date, deal_id)
