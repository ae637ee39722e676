WITH earlier AS (
    SELECT * FROM deal_log WHERE loaded_at < TIMESTAMP '2024-10-01'
    QUALIFY amount >= 0
        AND row_number() OVER (PARTITION BY deal_id ORDER BY updated_at DESC, loaded_at DESC) = 1
),
paired AS (
    SELECT deal_id, o.amount AS old_amount, n.amount AS new_amount,
        CASE WHEN o.deal_id IS NULL THEN 'added' WHEN n.deal_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
        concat_ws(',',
            CASE WHEN o.amount IS DISTINCT FROM n.amount THEN 'amount' END,
            CASE WHEN o.close_date IS DISTINCT FROM n.close_date THEN 'close_date' END,
            CASE WHEN o.contact_id IS DISTINCT FROM n.contact_id THEN 'contact_id' END,
            CASE WHEN o.deal_name IS DISTINCT FROM n.deal_name THEN 'deal_name' END,
            CASE WHEN o.stage_id IS DISTINCT FROM n.stage_id THEN 'stage_id' END
        ) AS differing
    FROM earlier o FULL JOIN counted_deals n USING (deal_id)
)
SELECT deal_id, change, CASE WHEN change = 'changed' THEN differing END AS changed_columns,
    old_amount, new_amount
FROM paired
WHERE differing <> ''
