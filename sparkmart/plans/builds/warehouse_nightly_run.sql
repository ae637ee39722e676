WITH nights AS (
    SELECT run_at
    FROM (SELECT unnest(['2024-07-01', '2024-10-01', '2025-01-01']::TIMESTAMP[]) AS run_at)
    WHERE (SELECT max(loaded_at) FROM contact_log WHERE loaded_at < run_at)
            >= run_at - INTERVAL 48 HOUR
        AND (SELECT max(loaded_at) FROM deal_log WHERE loaded_at < run_at)
            >= run_at - INTERVAL 48 HOUR
),
seen_contacts AS (
    SELECT run_at, contact_id, country_code FROM nights JOIN contact_log ON loaded_at < run_at
    QUALIFY row_number()
        OVER (PARTITION BY run_at, contact_id ORDER BY updated_at DESC, loaded_at DESC) = 1
),
seen_deals AS (
    SELECT run_at, contact_id, amount FROM nights JOIN deal_log ON loaded_at < run_at
    QUALIFY amount >= 0 AND row_number()
        OVER (PARTITION BY run_at, deal_id ORDER BY updated_at DESC, loaded_at DESC) = 1
)
SELECT run_at, country_code, count(DISTINCT contact_id) AS contact_count,
    count(amount) AS deal_count,
    coalesce(sum(amount::DECIMAL(18, 4))::DOUBLE, 0) AS total_deal_amount
FROM (SELECT unnest((SELECT list(run_at) FROM nights)) AS run_at, country_code FROM country_codes)
LEFT JOIN seen_contacts USING (run_at, country_code)
LEFT JOIN seen_deals USING (run_at, contact_id)
GROUP BY ALL
