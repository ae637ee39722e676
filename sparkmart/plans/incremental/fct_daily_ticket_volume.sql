SELECT created_at::DATE AS ticket_date, count(*) AS ticket_count FROM tickets GROUP BY 1
