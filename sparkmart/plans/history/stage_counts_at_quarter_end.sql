WITH quarter_ends AS (
    SELECT unnest(['2023-12-31', '2024-03-31', '2024-06-30', '2024-09-30', '2024-12-31']::DATE[])
        AS as_of_date
),
states AS (
    SELECT * FROM quarter_ends JOIN contact_edits ON updated_at <= as_of_date::TIMESTAMP
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY as_of_date, contact_id)
)
SELECT as_of_date, pipeline_stage_id, stage_name, count(*) AS contact_count
FROM states LEFT JOIN raw_stages ON stage_id = pipeline_stage_id
GROUP BY ALL
