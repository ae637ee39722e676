SELECT contact_id, known.contact_id IS NOT NULL AS is_known,
    coalesce(d.n, 0) AS deal_count, coalesce(p.n, 0) AS prescription_count,
    CASE WHEN d.n > 0 AND p.n > 0 THEN 'both' WHEN d.n > 0 THEN 'deals_only'
        WHEN p.n > 0 THEN 'prescriptions_only' ELSE 'neither' END AS activity
FROM contacts known
FULL JOIN (SELECT contact_id, count(*) AS n FROM deals GROUP BY 1) d USING (contact_id)
FULL JOIN (SELECT contact_id, count(*) AS n FROM prescriptions GROUP BY 1) p USING (contact_id)
WHERE contact_id IS NOT NULL
