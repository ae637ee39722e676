WITH calendar AS (
    SELECT unnest(generate_series(DATE '2023-10-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE
        AS month
),
monthly AS (
    SELECT month, count(prescription_id) AS prescription_count,
        coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue
    FROM calendar LEFT JOIN sales ON month = date_trunc('month', prescription_date)
    GROUP BY month
)
SELECT *, (sum(revenue) OVER w)::DECIMAL(28, 2) AS running_revenue,
    (revenue - lag(revenue) OVER w)::DOUBLE / nullif(lag(revenue) OVER w, 0)::DOUBLE AS growth
FROM monthly
WINDOW w AS (ORDER BY month)
