WITH arrivals(source_table, id, updated_at, first_load) AS (
    SELECT 'raw_contacts', id, updated_at, min(_loaded_at) FROM raw_contacts GROUP BY ALL
    UNION ALL SELECT 'raw_deals', deal_id, updated_at, min(_loaded_at) FROM raw_deals GROUP BY ALL
    UNION ALL
    SELECT 'raw_tickets', ticket_id, updated_at, min(_loaded_at) FROM raw_tickets GROUP BY ALL
),
lookbacks AS (
    SELECT source_table, unnest([1, 3, 7, 14, 30, 90]) AS lookback_days
    FROM (SELECT unnest(['raw_contacts', 'raw_deals', 'raw_tickets']) AS source_table)
)
SELECT source_table, lookback_days, count(id) AS edits,
    count(id) FILTER (first_load > updated_at + to_days(lookback_days)) AS late_edits,
    count(DISTINCT id) FILTER (first_load > updated_at + to_days(lookback_days)) AS late_records,
    late_edits / nullif(edits, 0) AS late_share
FROM lookbacks LEFT JOIN arrivals USING (source_table)
GROUP BY source_table, lookback_days
