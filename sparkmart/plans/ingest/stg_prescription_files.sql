WITH lines AS (
    SELECT *, line <> '' AND NOT starts_with(line, 'prescription_id,') AS counts,
        regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),){10}') AS splits,
        if(counts AND splits, [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
        ], NULL) AS f
    FROM prescription_csv
),
typed AS (
    SELECT *,
        [if(regexp_full_match(x, '[+-]?[0-9]+'), TRY_CAST(x AS BIGINT), NULL) FOR x IN f[1:5]] AS n,
        TRY_CAST(n[5] AS INT) AS quantity,
        if(strftime(TRY_CAST(f[6] AS DATE), '%Y-%m-%d') = f[6] AND length(f[6]) = 10
            AND f[6] >= '0001', TRY_CAST(f[6] AS DATE), NULL) AS issued,
        if(regexp_full_match(f[8], '[+-]?[0-9]+(\.[0-9]+)?'), f[8], NULL) AS dosage,
        if(strftime(TRY_CAST(f[10] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[10]
            AND length(f[10]) = 19 AND f[10] >= '0001', TRY_CAST(f[10] AS TIMESTAMP), NULL)
            AS created_at
    FROM lines
),
judged AS (
    SELECT *, [
        n[1] IS NULL, n[2] IS NULL, n[3] IS NULL, n[4] IS NULL, quantity IS NULL, issued IS NULL,
        false, dosage IS NULL, false, created_at IS NULL
    ] AS unread, [i FOR i IN range(1, 11) IF unread[i] AND f[i] IS NOT NULL][1] AS bad
    FROM typed
)
SELECT file_name, count(f) AS record_count, count(*) FILTER (counts AND NOT splits) AS unsplit_lines,
    if(count(bad) = 0, 'success', 'error') AS status,
    min(line_id) FILTER (bad > 0) AS bad_line_id,
    arg_min([
        'prescription_id', 'contact_id', 'owner_id', 'product_id', 'quantity', 'prescription_date',
        'medication_type', 'dosage_amount', 'notes', 'created_at'
    ][bad], line_id) AS bad_column,
    arg_min(f[bad], line_id) AS bad_value,
    if(count(bad) = 0, count(f), 0) AS staged_rows,
    if(count(bad) = 0, sum(quantity)::BIGINT, NULL) AS total_quantity,
    if(count(bad) = 0, max(issued), NULL) AS max_prescription_date,
    if(count(bad) = 0, max(created_at), NULL) AS max_created_at
FROM judged
GROUP BY file_name
