WITH names AS (
    SELECT ['first_name', 'last_name', 'email', 'country_code', 'pipeline_stage_id', 'created_at',
        'updated_at'] AS all_names
),
cells AS (
    SELECT unnest((SELECT all_names FROM names)) AS column_name,
        unnest([first_name, last_name, email, country_code, pipeline_stage_id::VARCHAR,
            created_at::VARCHAR, updated_at::VARCHAR]) AS value
    FROM contacts
),
counted AS (SELECT *, count(*) AS n FROM cells WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, (SELECT count(*) FROM contacts) AS row_count,
    1 - coalesce(sum(n), 0) / (SELECT nullif(count(*), 0) FROM contacts) AS null_rate,
    count(value) AS distinct_count, count(value) / sum(n) AS distinct_ratio,
    max(n) / sum(n) AS top_value_share,
    CASE WHEN column_name IN ('created_at', 'updated_at') THEN
        date_diff('microsecond', max(TRY_CAST(value AS TIMESTAMP)), TIMESTAMP '2025-01-01') / 3600e6
    END AS age_hours
FROM (SELECT unnest(all_names) AS column_name FROM names) LEFT JOIN counted USING (column_name)
GROUP BY column_name
