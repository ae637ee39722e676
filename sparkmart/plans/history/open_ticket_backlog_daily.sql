WITH calendar AS (
    SELECT unnest(generate_series(DATE '2023-10-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE
        AS backlog_date
),
open_states AS (
    SELECT updated_at::DATE AS first_day,
        coalesce((lead(updated_at) OVER w)::DATE, 'infinity') AS replaced_on,
        bool_or(is_closed) OVER w AS was_closed
    FROM ticket_edits LEFT JOIN raw_stages USING (stage_id)
    WINDOW w AS (PARTITION BY ticket_id ORDER BY updated_at)
    QUALIFY NOT is_closed
)
SELECT backlog_date, count(first_day) AS open_tickets,
    count(*) FILTER (was_closed) AS reopened_tickets
FROM calendar LEFT JOIN open_states ON backlog_date >= first_day AND backlog_date < replaced_on
GROUP BY backlog_date
