-- A name in braces stands for the statement of that job.
WITH histories(model, id, valid_from, is_current, is_unfilled) AS (
    SELECT 'snap_patients', contact_id, valid_from, valid_to IS NULL, email IS NULL
    FROM ({snap_patients})
    UNION ALL SELECT 'snap_deals_check', deal_id, valid_from, valid_to IS NULL, stage_id IS NULL
    FROM ({snap_deals_check})
    UNION ALL SELECT 'snap_doctors_roster', doctor_id, valid_from, is_current, email IS NULL
    FROM ({snap_doctors_roster})
    UNION ALL SELECT 'scd2_contact_merge', contact_id, valid_from, is_current, email IS NULL
    FROM ({scd2_contact_merge})
    UNION ALL SELECT 'scd2_deal_history', deal_id, valid_from, is_current, stage_id IS NULL
    FROM ({scd2_deal_history})
    UNION ALL SELECT 'stream_contact_scd2', contact_id, updated_at,
        updated_at = max(updated_at) OVER (PARTITION BY contact_id), email IS NULL
    FROM contact_edits
    UNION ALL SELECT 'legacy_contact_history', contact_id, valid_from, is_current, email IS NULL
    FROM legacy_contact_history
),
counted AS (
    SELECT *, count(*) FILTER (is_current) OVER (PARTITION BY model, id) AS current_of_key,
        count(valid_from) OVER (PARTITION BY model, id, valid_from) AS copies
    FROM histories
),
results AS (
    SELECT model, unnest(['one_current_row', 'unique_version', 'current_not_null']) AS test,
        count(id) AS versions, count(*) FILTER (is_current) AS current_versions,
        unnest([
            count(DISTINCT id) FILTER (current_of_key > 1),
            count(DISTINCT (id, valid_from)) FILTER (copies > 1),
            count(*) FILTER (is_current AND is_unfilled)
        ]) AS failures
    FROM unnest([
        'snap_patients', 'snap_deals_check', 'snap_doctors_roster', 'scd2_contact_merge',
        'scd2_deal_history', 'stream_contact_scd2', 'legacy_contact_history'
    ]) models(model)
    LEFT JOIN counted USING (model)
    GROUP BY model
)
SELECT *, if(failures = 0, 'pass', if(test = 'current_not_null', 'warn', 'error')) AS status
FROM results
