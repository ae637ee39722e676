WITH changes AS (
    SELECT * FROM deal_edits
    WINDOW w AS (PARTITION BY deal_id ORDER BY updated_at)
    QUALIFY row_number() OVER w = 1
        OR stage_id IS DISTINCT FROM lag(stage_id) OVER w
        OR close_date IS DISTINCT FROM lag(close_date) OVER w
        OR amount IS DISTINCT FROM lag(amount) OVER w
)
SELECT deal_id, (row_number() OVER w)::INT AS version_no, stage_id, close_date, amount,
    updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
    lead(updated_at) OVER w IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY deal_id ORDER BY updated_at)
