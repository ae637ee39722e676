WITH snapshots AS (
    SELECT unnest(['2024-04-01', '2024-07-01', '2024-10-01', 'infinity']::TIMESTAMP[]) AS run_at
),
seen AS (
    SELECT contact_id, run_at, max(updated_at) AS newest
    FROM snapshots JOIN contact_log ON loaded_at < run_at GROUP BY ALL
),
changes AS (
    SELECT contact_id FROM contact_edits
    WINDOW w AS (PARTITION BY contact_id ORDER BY updated_at)
    QUALIFY row_number() OVER w = 1
        OR email IS DISTINCT FROM lag(email) OVER w
        OR pipeline_stage_id IS DISTINCT FROM lag(pipeline_stage_id) OVER w
        OR country_code IS DISTINCT FROM lag(country_code) OVER w
)
SELECT *, history_versions - snapshot_versions AS difference
FROM (SELECT contact_id, count(DISTINCT newest) AS snapshot_versions FROM seen GROUP BY 1)
JOIN (SELECT contact_id, count(*) AS history_versions FROM changes GROUP BY 1) USING (contact_id)
