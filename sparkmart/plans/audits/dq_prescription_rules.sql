WITH judged AS (
    SELECT
        unnest([
            CASE WHEN dosage_amount = 0 THEN 'no_zero_dosage' END,
            CASE WHEN price > quantity * price THEN 'price_within_total' END,
            CASE WHEN prescription_date IS DISTINCT FROM created_at::DATE THEN 'dates_equal' END
        ]) AS rule,
        prescription_id, quantity, dosage_amount, prescription_date
    FROM sales
)
SELECT * FROM judged WHERE rule IS NOT NULL
