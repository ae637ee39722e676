WITH loads(source_table, load_date) AS (
    SELECT 'raw_contacts', _loaded_at::DATE FROM raw_contacts
    UNION ALL SELECT 'raw_deals', _loaded_at::DATE FROM raw_deals
    UNION ALL SELECT 'raw_prescriptions', _loaded_at::DATE FROM raw_prescriptions
    UNION ALL SELECT 'raw_tickets', _loaded_at::DATE FROM raw_tickets
),
calendar AS (
    SELECT source_table,
        unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM loads GROUP BY source_table
),
daily AS (
    SELECT source_table, load_date, count(loads.load_date) AS row_count
    FROM calendar LEFT JOIN loads USING (source_table, load_date) GROUP BY ALL
),
compared AS (
    SELECT *, CASE WHEN count(*) OVER w = 7 THEN sum(row_count) OVER w END AS week_before
    FROM daily
    WINDOW w AS (
        PARTITION BY source_table ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
)
SELECT source_table, load_date, row_count, week_before / 7 AS baseline,
    if(7 * row_count > 2 * week_before OR 14 * row_count < week_before, 'warn', 'pass') AS status
FROM compared
