SELECT stage_name, sort_order, probability, is_closed,
    count(deal_id) AS prod_deal_count,
    coalesce(sum(amount::DECIMAL(18, 4))::DOUBLE, 0) AS prod_total_amount,
    count(deal_id) FILTER (amount >= 500) AS new_deal_count,
    coalesce((sum(amount::DECIMAL(18, 4)) FILTER (amount >= 500))::DOUBLE, 0) AS new_total_amount
FROM raw_stages LEFT JOIN counted_deals USING (stage_id)
GROUP BY ALL
