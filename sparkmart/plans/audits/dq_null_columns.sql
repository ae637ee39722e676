WITH counted AS (
    SELECT count(*) AS total_rows, [
        ('contact_id', count(contact_id)),
        ('owner_id', count(owner_id)),
        ('product_id', count(product_id)),
        ('quantity', count(quantity)),
        ('prescription_date', count(prescription_date)),
        ('medication_type', count(medication_type)),
        ('dosage_amount', count(dosage_amount)),
        ('created_at', count(created_at)),
        ('any_column', count('' || contact_id || owner_id || product_id || quantity
            || prescription_date || medication_type || dosage_amount || created_at))
    ]::STRUCT(column_name VARCHAR, filled BIGINT)[] AS tested
    FROM prescriptions
)
SELECT column_name, total_rows - filled AS null_rows, total_rows,
    CASE WHEN null_rows = 0 THEN 'pass'
        WHEN column_name IN ('dosage_amount', 'any_column') THEN 'warn' ELSE 'error' END AS status
FROM (SELECT total_rows, unnest(tested, recursive := true) FROM counted)
