SELECT deal_id, stage_name, amount,
    CASE WHEN stage_name = 'closed-won' AND amount > 50000 THEN 'enterprise-closed'
        WHEN stage_name = 'closed-won' AND amount > 10000 THEN 'mid-market-closed'
        WHEN stage_name IN ('proposal', 'demo') AND amount > 50000 THEN 'enterprise-pipeline'
    END AS deal_class
FROM deals LEFT JOIN raw_stages USING (stage_id)
