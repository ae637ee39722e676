WITH cells AS (
    SELECT o.deal_id AS old_id, n.deal_id AS new_id, unnest([
        {'column_name': 'amount', 'was': (o.amount + 0)::VARCHAR, 'now': (n.amount + 0)::VARCHAR},
        {'column_name': 'close_date', 'was': o.close_date::VARCHAR, 'now': n.close_date::VARCHAR},
        {'column_name': 'contact_id', 'was': o.contact_id::VARCHAR, 'now': n.contact_id::VARCHAR},
        {'column_name': 'deal_name', 'was': o.deal_name, 'now': n.deal_name},
        {'column_name': 'stage_id', 'was': o.stage_id::VARCHAR, 'now': n.stage_id::VARCHAR}
    ], recursive := true), old_id = new_id AS in_both
    FROM legacy_deals o FULL JOIN deals n ON o.deal_id = n.deal_id
)
SELECT column_name,
    count(*) FILTER (in_both AND was IS NOT DISTINCT FROM now) AS equal_rows,
    count(*) FILTER (was <> now) AS differing_rows,
    count(*) FILTER (in_both AND was IS NULL AND now IS NOT NULL) AS filled_rows,
    count(*) FILTER (in_both AND was IS NOT NULL AND now IS NULL) AS emptied_rows,
    count(new_id) FILTER (old_id IS NULL) AS added_rows,
    count(old_id) FILTER (new_id IS NULL) AS removed_rows,
    equal_rows / nullif(count(in_both), 0) AS match_rate
FROM unnest(['amount', 'close_date', 'contact_id', 'deal_name', 'stage_id']) compared(column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
