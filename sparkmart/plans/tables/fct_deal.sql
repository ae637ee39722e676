SELECT md5(deal_id::VARCHAR) AS deal_key, deal_id, deal_name, patient_key, pipeline_stage_key,
    amount, close_date, created_at, updated_at
FROM counted_deals
