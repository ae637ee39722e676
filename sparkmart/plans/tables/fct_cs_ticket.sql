SELECT ticket_id, md5(o.owner_id::VARCHAR) AS owner_key, priority, is_closed, created_at,
    resolved_at, (resolved_at::DATE - created_at::DATE)::INT AS sla_days,
    CASE WHEN sla_days <= 1 THEN 'same_day' WHEN sla_days IN (2, 3) THEN 'on_time'
        ELSE 'breached' END AS sla_bucket
FROM tickets t
LEFT JOIN owners o ON o.owner_id = t.owner_id
LEFT JOIN raw_stages USING (stage_id)
