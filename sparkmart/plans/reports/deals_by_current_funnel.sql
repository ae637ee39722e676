WITH funnels AS (
    SELECT * FROM raw_funnels
    QUALIFY row_number()
        OVER (PARTITION BY pipeline_id ORDER BY updated_at DESC, _loaded_at DESC) = 1
)
SELECT pipeline_id, pipeline_name, is_active, count(deal_id) AS deal_count,
    coalesce(sum(amount::DECIMAL(18, 4))::DOUBLE, 0) AS total_amount
FROM funnels
LEFT JOIN raw_stages USING (pipeline_id)
LEFT JOIN counted_deals USING (stage_id)
GROUP BY ALL
