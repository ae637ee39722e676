WITH counted(child_table, column_name, checked_rows, matched_rows) AS (
    SELECT 'raw_deals', 'contact_id', count(*),
        count(*) FILTER (contact_id IN (SELECT id FROM raw_contacts))
    FROM deals WHERE created_at >= TIMESTAMP '2024-01-01'
    UNION ALL
    SELECT 'raw_prescriptions', 'owner_id', count(*),
        count(*) FILTER (owner_id IN (SELECT owner_id FROM raw_owners))
    FROM prescriptions WHERE created_at >= TIMESTAMP '2024-01-01'
    UNION ALL
    SELECT 'raw_tickets', 'owner_id', count(*),
        count(*) FILTER (owner_id IN (SELECT owner_id FROM raw_owners))
    FROM tickets WHERE created_at >= TIMESTAMP '2024-01-01'
)
SELECT child_table, column_name, checked_rows, checked_rows - matched_rows AS orphan_rows,
    orphan_rows / nullif(checked_rows, 0) AS orphan_share,
    if(40 * orphan_rows > checked_rows, 'warn', 'pass') AS status
FROM counted
