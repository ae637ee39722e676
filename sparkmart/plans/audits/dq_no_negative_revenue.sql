SELECT contact_id, product_id, sum(revenue)::DECIMAL(28, 2) AS net_revenue,
    count(revenue) AS row_count
FROM sales
GROUP BY ALL
HAVING net_revenue < 0
