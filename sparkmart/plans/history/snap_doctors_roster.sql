WITH rosters AS (
    SELECT _loaded_at, row_number() OVER w AS roster_no, lead(_loaded_at) OVER w AS next_at
    FROM (SELECT DISTINCT _loaded_at FROM raw_owners)
    WINDOW w AS (ORDER BY _loaded_at)
),
-- Consecutive rosters that list a doctor with the same values get the same stretch number.
listed AS (
    SELECT *, roster_no - dense_rank() OVER (
        PARTITION BY owner_id, first_name, last_name, email, specialty ORDER BY roster_no
    ) AS stretch
    FROM raw_owners JOIN rosters USING (_loaded_at)
)
SELECT owner_id AS doctor_id, first_name, last_name, email, specialty,
    min(_loaded_at) AS valid_from,
    CASE WHEN bool_and(next_at IS NOT NULL) THEN max(next_at) END AS valid_to,
    bool_or(next_at IS NULL) AS is_current
FROM listed
GROUP BY owner_id, first_name, last_name, email, specialty, stretch
