WITH tested(model, ancestors, total, failing) AS (
    SELECT 'dim_patient', []::VARCHAR[], count(*), count(*) FILTER (email IS NULL) FROM contacts
    UNION ALL
    SELECT 'fct_deal', ['dim_patient'], count(*),
        count(*) FILTER (patient_key IS NULL OR pipeline_stage_key IS NULL)
    FROM counted_deals
    UNION ALL
    SELECT 'fct_prescription', ['dim_patient'], count(*),
        count(*) FILTER (patient_key IS NULL OR doctor_key IS NULL OR prescription_date IS NULL
            OR medication_type NOT IN ('tablet', 'liquid', 'injection', 'topical'))
    FROM sales
    UNION ALL SELECT 'mrt_deals_funnel', ['dim_patient', 'fct_deal'], 0, 0
    UNION ALL SELECT 'mrt_country_summary', ['dim_patient', 'fct_deal'], 0, 0
    UNION ALL SELECT 'mrt_patient_prescriptions', ['dim_patient', 'fct_prescription'], 0, 0
),
judged AS (
    SELECT *, failing * 100 > total * max_fail_pct AS errs
    FROM (SELECT *, unnest([0, 5]) AS max_fail_pct FROM tested)
),
gated AS (
    SELECT *, EXISTS (
        SELECT 1 FROM judged parent
        WHERE parent.errs AND parent.max_fail_pct = j.max_fail_pct
            AND list_contains(j.ancestors, parent.model)
    ) AS skipped
    FROM judged j
)
SELECT max_fail_pct, model,
    CASE WHEN skipped THEN 'skipped' WHEN errs THEN 'error' WHEN failing > 0 THEN 'warn'
        ELSE 'pass' END AS status,
    CASE WHEN NOT skipped THEN failing END AS failing_rows
FROM gated
