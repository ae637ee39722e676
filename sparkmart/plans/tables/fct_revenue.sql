SELECT prescription_id, coalesce(patient_key, '-1') AS patient_key,
    coalesce(doctor_key, '-1') AS doctor_key, coalesce(product_key, '-1') AS product_key,
    prescription_date, quantity, unit_price, revenue
FROM sales
