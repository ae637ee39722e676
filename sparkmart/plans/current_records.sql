-- Steps that many statements share. A *_log has all rows, with the run that first sees each;
-- *_edits has one row per id and time of change; the plural name has the latest row per id.
WITH load_runs(run_no, since, until) AS (
    VALUES
        (1, TIMESTAMP '-infinity', TIMESTAMP '2024-07-01'),
        (2, TIMESTAMP '2024-07-01', TIMESTAMP '2024-10-01'),
        (3, TIMESTAMP '2024-10-01', TIMESTAMP 'infinity')
),
contact_log AS (
    SELECT id AS contact_id, first_name, last_name, email,
        upper(trim(country_code, ' ')) AS country_code,
        pipeline_stage_id, created_at, updated_at, _loaded_at AS loaded_at, run_no
    FROM raw_contacts JOIN load_runs ON _loaded_at >= since AND _loaded_at < until
),
deal_log AS (
    SELECT deal_id, deal_name, contact_id, stage_id, amount AS amount_text,
        CASE WHEN regexp_full_match(amount, ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN TRY_CAST(amount AS DOUBLE) END AS amount,
        close_date, created_at, updated_at, _loaded_at AS loaded_at, run_no
    FROM raw_deals JOIN load_runs ON _loaded_at >= since AND _loaded_at < until
),
prescription_log AS (
    SELECT * EXCLUDE (_loaded_at, since, until), _loaded_at AS loaded_at
    FROM raw_prescriptions JOIN load_runs ON _loaded_at >= since AND _loaded_at < until
),
ticket_log AS (
    SELECT * EXCLUDE (_loaded_at, since, until), _loaded_at AS loaded_at
    FROM raw_tickets JOIN load_runs ON _loaded_at >= since AND _loaded_at < until
),
contact_edits AS (
    SELECT * FROM contact_log
    QUALIFY row_number() OVER (PARTITION BY contact_id, updated_at ORDER BY loaded_at DESC) = 1
),
deal_edits AS (
    SELECT * FROM deal_log
    QUALIFY row_number() OVER (PARTITION BY deal_id, updated_at ORDER BY loaded_at DESC) = 1
),
ticket_edits AS (
    SELECT * FROM ticket_log
    QUALIFY row_number() OVER (PARTITION BY ticket_id, updated_at ORDER BY loaded_at DESC) = 1
),
contacts AS (
    SELECT * FROM contact_edits QUALIFY updated_at = max(updated_at) OVER (PARTITION BY contact_id)
),
deals AS (
    SELECT * FROM deal_edits QUALIFY updated_at = max(updated_at) OVER (PARTITION BY deal_id)
),
tickets AS (
    SELECT * FROM ticket_edits QUALIFY updated_at = max(updated_at) OVER (PARTITION BY ticket_id)
),
prescriptions AS (
    SELECT * FROM prescription_log
    QUALIFY row_number() OVER (PARTITION BY prescription_id ORDER BY loaded_at DESC) = 1
),
owners AS (
    SELECT * FROM raw_owners
    QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY _loaded_at DESC) = 1
),
products AS (
    SELECT * REPLACE (upper(trim(category_code, ' ')) AS category_code),
        CAST(CAST(price AS VARCHAR) AS DECIMAL(28, 2)) AS unit_price
    FROM raw_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _loaded_at DESC) = 1
),
counted_deals AS (
    SELECT d.*, md5(c.contact_id::VARCHAR) AS patient_key,
        md5(s.stage_id::VARCHAR) AS pipeline_stage_key
    FROM deals d
    LEFT JOIN contacts c ON c.contact_id = d.contact_id
    LEFT JOIN raw_stages s ON s.stage_id = d.stage_id
    WHERE d.amount >= 0
),
sales AS (
    SELECT r.*, md5(c.contact_id::VARCHAR) AS patient_key, md5(o.owner_id::VARCHAR) AS doctor_key,
        md5(p.product_id::VARCHAR) AS product_key, c.country_code, p.category_code, p.price,
        p.unit_price, CAST(r.quantity * p.unit_price AS DECIMAL(28, 2)) AS revenue
    FROM prescriptions r
    LEFT JOIN contacts c ON c.contact_id = r.contact_id
    LEFT JOIN owners o ON o.owner_id = r.owner_id
    LEFT JOIN products p ON p.product_id = r.product_id
)
