SELECT 'medication_type' AS column_name, medication_type AS value, count(*) AS row_count,
    'error' AS severity
FROM prescriptions
WHERE medication_type NOT IN ('tablet', 'liquid', 'injection', 'topical')
GROUP BY medication_type
UNION ALL
SELECT 'priority', priority, count(*), 'warn'
FROM tickets
WHERE priority NOT IN ('low', 'normal', 'high', 'urgent')
GROUP BY priority
