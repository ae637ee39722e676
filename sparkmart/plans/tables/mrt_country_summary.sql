SELECT country_code, country_name, region, count(DISTINCT contact_id) AS contact_count,
    count(deal_id) AS deal_count,
    coalesce(sum(amount::DECIMAL(18, 4))::DOUBLE, 0) AS total_deal_amount
FROM country_codes
LEFT JOIN contacts USING (country_code)
LEFT JOIN counted_deals USING (contact_id)
GROUP BY ALL
