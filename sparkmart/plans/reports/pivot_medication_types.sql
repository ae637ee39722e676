SELECT contact_id,
    count(*) FILTER (medication_type = 'tablet') > 0 AS has_tablet,
    count(*) FILTER (medication_type = 'liquid') > 0 AS has_liquid,
    count(*) FILTER (medication_type = 'injection') > 0 AS has_injection,
    count(*) FILTER (medication_type = 'topical') > 0 AS has_topical,
    coalesce(sum(quantity) FILTER (medication_type = 'tablet'), 0)::BIGINT AS tablet_quantity,
    coalesce(sum(quantity) FILTER (medication_type = 'liquid'), 0)::BIGINT AS liquid_quantity,
    coalesce(sum(quantity) FILTER (medication_type = 'injection'), 0)::BIGINT AS injection_quantity,
    coalesce(sum(quantity) FILTER (medication_type = 'topical'), 0)::BIGINT AS topical_quantity,
    count(*) FILTER (medication_type IS NULL
        OR medication_type NOT IN ('tablet', 'liquid', 'injection', 'topical')) AS other_count
FROM prescriptions
WHERE contact_id IS NOT NULL
GROUP BY contact_id
