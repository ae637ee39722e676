SELECT deal_id, contact_id, stage_id, amount, created_at, updated_at
FROM deals
WHERE created_at >= TIMESTAMP '2024-10-03'
