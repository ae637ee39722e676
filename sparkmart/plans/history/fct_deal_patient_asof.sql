SELECT deal_id, d.contact_id, d.created_at, c.updated_at AS patient_valid_from,
    c.pipeline_stage_id AS patient_stage_id, email, country_code
FROM deals d
ASOF LEFT JOIN contact_edits c ON c.contact_id = d.contact_id AND d.created_at >= c.updated_at
