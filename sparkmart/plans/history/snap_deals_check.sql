WITH snapshots AS (
    SELECT unnest(['2024-04-01', '2024-07-01', '2024-10-01', '2025-01-01']::TIMESTAMP[]) AS run_at
),
seen AS (
    SELECT * FROM snapshots JOIN deal_log ON loaded_at < run_at
    QUALIFY row_number()
        OVER (PARTITION BY run_at, deal_id ORDER BY updated_at DESC, loaded_at DESC) = 1
),
opened AS (
    SELECT * FROM seen
    WINDOW w AS (PARTITION BY deal_id ORDER BY run_at)
    QUALIFY row_number() OVER w = 1
        OR stage_id IS DISTINCT FROM lag(stage_id) OVER w
        OR close_date IS DISTINCT FROM lag(close_date) OVER w
)
SELECT deal_id, stage_id, close_date, amount, run_at AS valid_from,
    lead(run_at) OVER (PARTITION BY deal_id ORDER BY run_at) AS valid_to
FROM opened
