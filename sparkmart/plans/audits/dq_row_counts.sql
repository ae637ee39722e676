WITH sizes(model, row_count, source_rows, source_ids) AS (
    SELECT 'fct_deal', (SELECT count(*) FROM counted_deals), count(*), count(DISTINCT deal_id)
    FROM raw_deals
    UNION ALL
    SELECT 'fct_prescription', (SELECT count(*) FROM sales), count(*),
        count(DISTINCT prescription_id)
    FROM raw_prescriptions
    UNION ALL
    SELECT 'fct_cs_ticket', (SELECT count(*) FROM tickets), count(*), count(DISTINCT ticket_id)
    FROM raw_tickets
),
bounds(model, test, row_count, min_rows, max_rows) AS (
    SELECT model, 'at_least_n_rows', row_count, 500, NULL FROM sizes
    UNION ALL SELECT model, 'row_count_between', row_count, 1000, source_rows FROM sizes
    UNION ALL SELECT model, 'equal_to_source', row_count, source_ids, source_ids FROM sizes
)
SELECT *, if(row_count < min_rows OR row_count > max_rows, 'error', 'pass') AS status FROM bounds
