WITH regions AS (
    SELECT coalesce(region, 'Other') AS region FROM country_codes UNION SELECT 'Other'
),
labels AS (
    SELECT coalesce(category_label, 'Other') AS label FROM product_categories UNION SELECT 'Other'
),
labelled AS (
    SELECT coalesce(region, 'Other') AS region, coalesce(category_label, 'Other') AS category_label,
        prescription_id, revenue
    FROM sales
    LEFT JOIN country_codes USING (country_code)
    LEFT JOIN product_categories USING (category_code)
),
cells AS (
    SELECT region, category_label, count(prescription_id) AS prescription_count,
        coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue
    FROM (SELECT region, unnest((SELECT list(label) FROM labels)) AS category_label FROM regions)
    LEFT JOIN labelled USING (region, category_label)
    GROUP BY ALL
)
SELECT *,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY region), 0)::DOUBLE AS share_of_region
FROM cells
