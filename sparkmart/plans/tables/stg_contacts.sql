SELECT contact_id, first_name, last_name, email, country_code, pipeline_stage_id,
    loaded_at, created_at, updated_at
FROM contact_log
