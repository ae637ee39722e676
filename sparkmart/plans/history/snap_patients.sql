WITH snapshots AS (
    SELECT unnest(['2024-04-01', '2024-07-01', '2024-10-01', 'infinity']::TIMESTAMP[]) AS run_at
),
seen AS (
    SELECT * FROM snapshots JOIN contact_log ON loaded_at < run_at
    QUALIFY row_number()
        OVER (PARTITION BY run_at, contact_id ORDER BY updated_at DESC, loaded_at DESC) = 1
),
opened AS (
    SELECT *, contact_id::VARCHAR AS id, epoch_us(updated_at)::VARCHAR AS since FROM seen
    QUALIFY run_at = min(run_at) OVER (PARTITION BY contact_id, updated_at)
)
SELECT contact_id, first_name, last_name, email, country_code, pipeline_stage_id, created_at,
    updated_at, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY contact_id ORDER BY run_at) AS valid_to,
    updated_at AS source_updated_at,
    sha1(length(id) || ':' || id || '|' || length(since) || ':' || since) AS version_id
FROM opened
