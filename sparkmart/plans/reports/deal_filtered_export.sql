SELECT deal_id, contact_id, stage_id, amount, close_date, created_at, updated_at
FROM deals JOIN raw_stages USING (stage_id)
WHERE (starts_with(deal_name, 'Refill') OR contains(deal_name, 'bundle'))
    AND stage_name <> 'closed-lost' AND stage_name <> 'lapsed'
    AND (amount >= 50 AND amount <= 500 OR close_date IS NULL)
