WITH times(source_table, column_name, record_id, value) AS (
    SELECT 'raw_contacts', 'created_at', contact_id, created_at FROM contacts
    UNION ALL SELECT 'raw_deals', 'created_at', deal_id, created_at FROM deals
    UNION ALL SELECT 'raw_prescriptions', 'created_at', prescription_id, created_at
    FROM prescriptions
    UNION ALL
    SELECT 'raw_prescriptions', 'prescription_date', prescription_id, prescription_date::TIMESTAMP
    FROM prescriptions
    UNION ALL SELECT 'raw_tickets', 'created_at', ticket_id, created_at FROM tickets
    UNION ALL SELECT 'raw_tickets', 'resolved_at', ticket_id, resolved_at FROM tickets
)
SELECT * FROM times WHERE value > TIMESTAMP '2025-01-01'
