WITH used(child_table, column_name, parent, id) AS (
    SELECT 'raw_contacts', 'pipeline_stage_id', 'stage', pipeline_stage_id FROM contacts
    UNION ALL SELECT 'raw_deals', 'contact_id', 'contact', contact_id FROM deals
    UNION ALL SELECT 'raw_deals', 'stage_id', 'stage', stage_id FROM deals
    UNION ALL SELECT 'raw_prescriptions', 'contact_id', 'contact', contact_id FROM prescriptions
    UNION ALL SELECT 'raw_prescriptions', 'owner_id', 'owner', owner_id FROM prescriptions
    UNION ALL SELECT 'raw_prescriptions', 'product_id', 'product', product_id FROM prescriptions
    UNION ALL SELECT 'raw_tickets', 'contact_id', 'contact', contact_id FROM tickets
    UNION ALL SELECT 'raw_tickets', 'owner_id', 'owner', owner_id FROM tickets
    UNION ALL SELECT 'raw_tickets', 'stage_id', 'stage', stage_id FROM tickets
),
known(parent, id) AS (
    SELECT 'contact', id FROM raw_contacts
    UNION SELECT 'owner', owner_id FROM raw_owners
    UNION SELECT 'product', product_id FROM raw_products
    UNION SELECT 'stage', stage_id FROM raw_stages
)
SELECT child_table, column_name, id AS missing_id, count(*) AS row_count
FROM used ANTI JOIN known USING (parent, id)
WHERE id IS NOT NULL
GROUP BY ALL
