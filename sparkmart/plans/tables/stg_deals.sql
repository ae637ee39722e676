SELECT deal_id, deal_name, contact_id, stage_id AS pipeline_stage_id, amount,
    coalesce(amount, 0) AS amount_or_zero, close_date, loaded_at, created_at, updated_at
FROM deal_log
