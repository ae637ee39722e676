SELECT md5(contact_id::VARCHAR) AS patient_key, contact_id, first_name, last_name, email,
    country_code, count(prescription_id) AS prescription_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM contacts LEFT JOIN prescriptions USING (contact_id)
GROUP BY ALL
