SELECT date_trunc('month', created_at)::DATE AS month, owner_id, count(*) AS ticket_count,
    count(*) FILTER (NOT is_closed) AS open_count,
    count(*) FILTER (created_at IS NOT NULL AND resolved_at IS NOT NULL) AS resolved_count,
    count(*) FILTER (resolved_at::DATE <= created_at::DATE + 3) AS in_time_count,
    in_time_count / nullif(resolved_count, 0) AS in_time_rate
FROM tickets LEFT JOIN raw_stages USING (stage_id)
GROUP BY 1, 2
