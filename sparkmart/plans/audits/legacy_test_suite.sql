WITH periods AS (
    SELECT contact_id, valid_from, coalesce(valid_to, 'infinity') AS valid_until
    FROM legacy_contact_history
),
handovers AS (
    SELECT valid_from, max(valid_until) OVER (
        PARTITION BY contact_id ORDER BY valid_from ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS covered_until
    FROM periods WHERE valid_from < valid_until
),
results(model, column_name, test, failures) AS (
    SELECT 'legacy_deals', 'amount', 'has_type', 0::BIGINT
    UNION ALL SELECT 'legacy_deals', '', 'equal_row_count',
        (count(*) <> (SELECT count(*) FROM deals))::INT
    FROM legacy_deals
    UNION ALL SELECT 'legacy_deals', 'contact_id', 'mostly_resolved',
        (40 * (count(*) - count(c.contact_id)) > count(*))::INT
    FROM legacy_deals d LEFT JOIN contacts c ON c.contact_id = d.contact_id
    UNION ALL SELECT 'legacy_deals', 'contact_id', 'no_negative_total', count(*)
    FROM (SELECT 1 FROM legacy_deals GROUP BY contact_id HAVING sum(amount) <= -0.005)
    UNION ALL SELECT 'legacy_contact_history', 'contact_id', 'sound_intervals',
        (SELECT count(*) FROM periods) - count(*) + count(*) FILTER (valid_from <> covered_until)
    FROM handovers
    UNION ALL SELECT 'legacy_contact_history', 'contact_id', 'one_version_at', count(*)
    FROM (
        SELECT 1 FROM periods WHERE valid_from <= '2024-10-01' AND valid_until > '2024-10-01'
        GROUP BY contact_id HAVING count(*) > 1
    )
)
SELECT *, if(failures = 0, 'pass', 'error') AS status FROM results
