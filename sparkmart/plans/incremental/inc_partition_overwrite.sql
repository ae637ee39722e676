WITH merged AS (
    SELECT prescription_id, run_no, date_trunc('month', prescription_date)::DATE AS month
    FROM prescription_log
    QUALIFY row_number() OVER (PARTITION BY prescription_id, run_no ORDER BY loaded_at DESC) = 1
),
-- A month is rewritten by the run that puts a row there, and by the next one to name that row.
rewrites AS (
    SELECT month,
        lead(run_no, 1, run_no) OVER (PARTITION BY prescription_id ORDER BY run_no) AS run_no
    FROM merged
),
months AS (SELECT month, max(run_no) AS partition_run FROM rewrites GROUP BY month)
SELECT prescription_id, month, prescription_date, quantity, dosage_amount, partition_run
FROM prescriptions JOIN months ON month IS NOT DISTINCT FROM date_trunc('month', prescription_date)
