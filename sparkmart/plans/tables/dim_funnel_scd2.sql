WITH edits AS (
    SELECT * FROM raw_funnels
    QUALIFY row_number() OVER (PARTITION BY pipeline_id, updated_at ORDER BY _loaded_at DESC) = 1
),
changes AS (
    SELECT *, pipeline_id::VARCHAR AS id, epoch_us(updated_at)::VARCHAR AS since FROM edits
    WINDOW w AS (PARTITION BY pipeline_id ORDER BY updated_at)
    QUALIFY row_number() OVER w = 1
        OR pipeline_name IS DISTINCT FROM lag(pipeline_name) OVER w
        OR is_active IS DISTINCT FROM lag(is_active) OVER w
)
SELECT md5(length(id) || ':' || id || '|' || length(since) || ':' || since) AS pipeline_key,
    pipeline_id, pipeline_name, is_active, updated_at AS valid_from,
    lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY pipeline_id ORDER BY updated_at)
