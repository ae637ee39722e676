WITH builds(build_no, sees_until, first_day, last_day) AS (
    VALUES
        (1, TIMESTAMP '2024-07-01', DATE '2024-01-01', DATE '2024-06-30'),
        (2, TIMESTAMP '2024-10-01', DATE '2024-06-28', DATE '2024-09-30'),
        (3, TIMESTAMP 'infinity', DATE '2024-09-28', DATE '2024-12-31'),
        (4, TIMESTAMP 'infinity', DATE '2024-06-01', DATE '2024-06-15')
),
seen AS (
    SELECT created_at::DATE AS event_date, prescription_id, quantity, dosage_amount, build_no
    FROM builds JOIN prescription_log ON loaded_at < sees_until
    QUALIFY row_number() OVER (PARTITION BY build_no, prescription_id ORDER BY loaded_at DESC) = 1
)
SELECT event_date, prescription_id, quantity, dosage_amount, build_no AS run_no
FROM seen
WHERE build_no = (SELECT max(build_no) FROM builds WHERE event_date BETWEEN first_day AND last_day)
