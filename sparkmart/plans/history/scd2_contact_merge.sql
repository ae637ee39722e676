WITH changes AS (
    SELECT *, [
        coalesce(length(x) || ':' || x, '-')
        FOR x IN [contact_id::VARCHAR, email, pipeline_stage_id::VARCHAR, country_code,
            epoch_us(updated_at)::VARCHAR]
    ] AS parts
    FROM contact_edits
    WINDOW w AS (PARTITION BY contact_id ORDER BY updated_at)
    QUALIFY row_number() OVER w = 1
        OR email IS DISTINCT FROM lag(email) OVER w
        OR pipeline_stage_id IS DISTINCT FROM lag(pipeline_stage_id) OVER w
        OR country_code IS DISTINCT FROM lag(country_code) OVER w
)
SELECT md5(array_to_string(parts, '|')) AS contact_scd_key, contact_id, email, pipeline_stage_id,
    country_code, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
    lead(updated_at) OVER w IS NULL AS is_current, md5(array_to_string(parts[2:4], '|')) AS row_hash
FROM changes
WINDOW w AS (PARTITION BY contact_id ORDER BY updated_at)
