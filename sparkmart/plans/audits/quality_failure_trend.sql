WITH judged(model, loaded_at, column_name, test, fails) AS (
    SELECT 'stg_contacts', loaded_at, 'email', 'not_null', email IS NULL FROM contact_log
    UNION ALL
    SELECT 'stg_contacts', loaded_at, 'email', 'matches_pattern',
        NOT regexp_full_match(email, '[A-Za-z0-9._+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+')
    FROM contact_log
    UNION ALL
    SELECT 'stg_deals', loaded_at, 'amount', 'not_null', amount IS NULL FROM deal_log
    UNION ALL
    SELECT 'stg_prescriptions', loaded_at, 'dosage_amount', 'not_null', dosage_amount IS NULL
    FROM prescription_log
    UNION ALL
    SELECT 'stg_prescriptions', loaded_at, 'medication_type', 'accepted_values',
        medication_type NOT IN ('tablet', 'liquid', 'injection', 'topical')
    FROM prescription_log
    UNION ALL
    SELECT 'stg_tickets', loaded_at, 'priority', 'accepted_values',
        priority NOT IN ('low', 'normal', 'high', 'urgent')
    FROM ticket_log
)
SELECT model, date_trunc('month', loaded_at)::DATE AS load_month, column_name, test,
    count(*) FILTER (fails) AS failures, count(*) AS total_rows,
    failures / total_rows AS failure_rate
FROM judged
GROUP BY model, load_month, column_name, test
