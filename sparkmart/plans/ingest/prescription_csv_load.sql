WITH records AS (
    SELECT line_id, [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
    ] AS f
    FROM prescription_csv
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),){10}')
),
typed AS (
    SELECT line_id, f,
        [if(regexp_full_match(x, '[+-]?[0-9]+'), TRY_CAST(x AS BIGINT), NULL) FOR x IN f[1:5]] AS n,
        TRY_CAST(n[5] AS INT) AS quantity,
        if(strftime(TRY_CAST(f[6] AS DATE), '%Y-%m-%d') = f[6] AND length(f[6]) = 10
            AND f[6] >= '0001', TRY_CAST(f[6] AS DATE), NULL) AS prescription_date,
        if(regexp_full_match(f[8], '[+-]?[0-9]+(\.[0-9]+)?'), TRY_CAST(f[8] AS DOUBLE), NULL)
            AS dosage_amount,
        if(strftime(TRY_CAST(f[10] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[10]
            AND length(f[10]) = 19 AND f[10] >= '0001', TRY_CAST(f[10] AS TIMESTAMP), NULL)
            AS created_at
    FROM records
)
SELECT line_id, n[1] AS prescription_id, n[2] AS contact_id, n[3] AS owner_id, n[4] AS product_id,
    quantity, prescription_date, f[7] AS medication_type, dosage_amount, f[9] AS notes, created_at
FROM typed
WHERE n[1] IS NOT NULL
    AND list_count(n[2:4]) = list_count(f[2:4])
    AND (quantity IS NULL) = (f[5] IS NULL)
    AND (prescription_date IS NULL) = (f[6] IS NULL)
    AND (dosage_amount IS NULL) = (f[8] IS NULL)
    AND (created_at IS NULL) = (f[10] IS NULL)
