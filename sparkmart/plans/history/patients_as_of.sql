SELECT contact_id, email, country_code, pipeline_stage_id, updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY contact_id ORDER BY updated_at) AS valid_to
FROM contact_edits
QUALIFY valid_from <= TIMESTAMP '2024-06-01'
    AND coalesce(valid_to, 'infinity') > TIMESTAMP '2024-06-01'
