SELECT deal_id, contact_id, row_number() OVER w AS deal_no, amount,
    (sum(amount::DECIMAL(18, 4)) OVER w)::DOUBLE AS running_amount,
    lag(amount) OVER w AS previous_amount,
    amount / nullif(sum(amount::DECIMAL(18, 4)) OVER (PARTITION BY contact_id), 0)
        AS share_of_contact
FROM counted_deals
WHERE contact_id IS NOT NULL
WINDOW w AS (PARTITION BY contact_id ORDER BY created_at NULLS LAST, deal_id)
