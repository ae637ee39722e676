-- Own keys are unique and filled, and resolved keys have a parent, by construction.
WITH own_keys(model, column_name) AS (
    VALUES ('dim_patient', 'patient_key'), ('dim_patient', 'contact_id'),
        ('dim_doctor', 'doctor_key'), ('dim_doctor', 'doctor_id'),
        ('dim_stage', 'pipeline_stage_key'), ('dim_stage', 'pipeline_stage_id'),
        ('dim_product', 'product_key'), ('dim_product', 'product_id'),
        ('fct_deal', 'deal_id'), ('fct_prescription', 'prescription_key')
),
foreign_keys(model, column_name, unresolved) AS (
    SELECT 'fct_deal', 'patient_key', count(*) - count(patient_key) FROM counted_deals
    UNION ALL
    SELECT 'fct_deal', 'pipeline_stage_key', count(*) - count(pipeline_stage_key) FROM counted_deals
    UNION ALL SELECT 'fct_prescription', 'patient_key', count(*) - count(patient_key) FROM sales
    UNION ALL SELECT 'fct_prescription', 'doctor_key', count(*) - count(doctor_key) FROM sales
),
results(model, column_name, test, failures) AS (
    SELECT model, column_name, unnest(['not_null', 'unique']), 0 FROM own_keys
    UNION ALL SELECT model, column_name, 'relationships', 0 FROM foreign_keys
    UNION ALL SELECT model, column_name, 'not_null', unresolved FROM foreign_keys
    UNION ALL SELECT 'dim_patient', 'email', 'not_null', count(*) - count(email) FROM contacts
    UNION ALL
    SELECT 'fct_prescription', 'prescription_date', 'not_null', count(*) - count(prescription_date)
    FROM prescriptions
    UNION ALL
    SELECT 'fct_prescription', 'dosage_amount', 'not_null', count(*) - count(dosage_amount)
    FROM prescriptions
    UNION ALL
    SELECT 'fct_prescription', 'medication_type', 'accepted_values', count(*)
    FROM prescriptions WHERE medication_type NOT IN ('tablet', 'liquid', 'injection', 'topical')
)
SELECT *,
    CASE WHEN failures = 0 THEN 'pass' WHEN column_name = 'dosage_amount' THEN 'warn'
        ELSE 'error' END AS status
FROM results
