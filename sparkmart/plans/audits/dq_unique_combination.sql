SELECT contact_id, product_id, prescription_date, count(*) AS row_count,
    min(prescription_id) AS first_prescription_id, max(prescription_id) AS last_prescription_id
FROM prescriptions
WHERE contact_id IS NOT NULL AND product_id IS NOT NULL AND prescription_date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
