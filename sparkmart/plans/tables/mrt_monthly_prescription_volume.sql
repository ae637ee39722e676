SELECT date_trunc('month', prescription_date)::DATE AS month, count(*) AS prescription_count,
    count(DISTINCT patient_key) AS patient_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    count(dosage_amount) AS confirmed_dose_count
FROM sales
WHERE prescription_date IS NOT NULL
GROUP BY 1
