SELECT stage_name, sort_order, probability, is_closed, count(deal_id) AS deal_count,
    coalesce(sum(amount::DECIMAL(18, 4))::DOUBLE, 0) AS total_amount,
    coalesce(total_amount / nullif(deal_count, 0), 0) AS avg_amount
FROM raw_stages LEFT JOIN counted_deals USING (stage_id)
GROUP BY ALL
