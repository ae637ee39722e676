WITH loads(source_table, max_loaded_at, warn_after_hours, error_after_hours) AS (
    SELECT 'raw_contacts', max(_loaded_at), 24, 48 FROM raw_contacts
    UNION ALL SELECT 'raw_deals', max(_loaded_at), 24, 48 FROM raw_deals
    UNION ALL SELECT 'raw_prescriptions', max(_loaded_at), 24, 48 FROM raw_prescriptions
    UNION ALL SELECT 'raw_tickets', max(_loaded_at), 24, 48 FROM raw_tickets
    UNION ALL SELECT 'raw_owners', max(_loaded_at), 14, 25 FROM raw_owners
    UNION ALL SELECT 'raw_products', max(_loaded_at), 24, 48 FROM raw_products
),
judged AS (
    SELECT source_table, max_loaded_at,
        floor(date_diff('microsecond', max_loaded_at, TIMESTAMP '2025-01-01 06:00') / 1e6)::BIGINT
            AS age_seconds,
        warn_after_hours, error_after_hours,
        CASE WHEN age_seconds <= warn_after_hours * 3600 THEN 'pass'
            WHEN age_seconds <= error_after_hours * 3600 THEN 'warn' ELSE 'error' END AS status
    FROM loads
)
SELECT *, bool_and(status <> 'error') OVER () AS build_allowed FROM judged
