WITH judged AS (
    SELECT ticket_id, created_at, resolved_at,
        (resolved_at::DATE - created_at::DATE)::INT AS sla_days,
        unnest([
            CASE WHEN resolved_at <= created_at THEN 'resolved_after_created' END,
            CASE WHEN sla_days < 0 OR sla_days > 730 THEN 'sla_days_in_range' END,
            CASE WHEN is_closed AND resolved_at IS NULL THEN 'closed_has_resolved_at' END
        ]) AS rule
    FROM tickets LEFT JOIN raw_stages USING (stage_id)
)
SELECT rule, ticket_id, created_at, resolved_at, sla_days FROM judged WHERE rule IS NOT NULL
