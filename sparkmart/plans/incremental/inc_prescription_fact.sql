SELECT md5(prescription_id::VARCHAR) AS prescription_key, prescription_id, patient_key, doctor_key,
    prescription_date, dosage_amount, quantity, run_no AS source_run
FROM sales
