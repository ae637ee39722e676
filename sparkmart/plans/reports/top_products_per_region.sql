WITH totals AS (
    SELECT region, product_id, sum(revenue)::DECIMAL(28, 2) AS revenue
    FROM sales JOIN country_codes USING (country_code)
    WHERE region IS NOT NULL AND revenue IS NOT NULL
    GROUP BY ALL
)
SELECT region, product_id, product_name, revenue,
    (rank() OVER (PARTITION BY region ORDER BY revenue DESC))::INT AS revenue_rank
FROM totals JOIN products USING (product_id)
QUALIFY revenue_rank <= 3
