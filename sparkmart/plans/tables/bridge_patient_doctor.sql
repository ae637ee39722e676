SELECT
    md5(length(contact_id::VARCHAR) || ':' || contact_id || '|'
        || length(owner_id::VARCHAR) || ':' || owner_id) AS bridge_key,
    contact_id, owner_id AS doctor_id, patient_key, doctor_key, count(*) AS prescription_count,
    min(prescription_date) AS first_date, max(prescription_date) AS last_date
FROM sales
WHERE patient_key IS NOT NULL AND doctor_key IS NOT NULL
GROUP BY contact_id, owner_id, patient_key, doctor_key
