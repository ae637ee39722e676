WITH calendar AS (
    SELECT unnest(generate_series(
        make_date(year(min(updated_at)), 1, 1),
        make_date(year(max(updated_at)), 12, 31),
        INTERVAL 1 DAY
    ))::DATE AS date_day
    FROM raw_deals
)
SELECT date_day, year(date_day)::INT AS year, quarter(date_day)::INT AS quarter,
    month(date_day)::INT AS month, day(date_day)::INT AS day_of_month,
    date_trunc('month', date_day)::DATE AS month_start, isodow(date_day)::INT AS day_of_week,
    isodow(date_day) IN (6, 7) AS is_weekend
FROM calendar
