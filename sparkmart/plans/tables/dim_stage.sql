SELECT md5(stage_id::VARCHAR) AS pipeline_stage_key, stage_id AS pipeline_stage_id, stage_name,
    pipeline_id, sort_order, probability, is_closed
FROM raw_stages
