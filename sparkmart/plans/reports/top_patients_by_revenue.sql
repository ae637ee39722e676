WITH totals AS (
    SELECT contact_id, count(*) AS prescription_count, sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM sales WHERE revenue IS NOT NULL GROUP BY contact_id
)
SELECT (row_number() OVER (ORDER BY revenue DESC, contact_id))::INT AS position,
    contact_id, first_name, last_name, prescription_count, revenue
FROM totals JOIN contacts USING (contact_id)
QUALIFY position <= 100
