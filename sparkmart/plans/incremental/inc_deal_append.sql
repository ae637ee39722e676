SELECT deal_id, contact_id, stage_id, amount, updated_at, loaded_at, run_no FROM deal_log
