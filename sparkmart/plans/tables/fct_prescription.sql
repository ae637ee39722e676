SELECT md5(prescription_id::VARCHAR) AS prescription_key, prescription_id, patient_key, doctor_key,
    prescription_date, medication_type, dosage_amount, notes, quantity, created_at
FROM sales
