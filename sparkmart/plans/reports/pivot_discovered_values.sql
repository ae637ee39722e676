WITH typed AS (
    SELECT * FROM prescriptions WHERE owner_id IS NOT NULL AND medication_type IS NOT NULL
),
cells AS (
    SELECT owner_id, unnest((SELECT list(DISTINCT medication_type) FROM typed)) AS medication_type
    FROM (SELECT DISTINCT owner_id FROM typed)
)
SELECT owner_id, medication_type, count(prescription_id) AS prescription_count
FROM cells LEFT JOIN typed USING (owner_id, medication_type)
GROUP BY ALL
