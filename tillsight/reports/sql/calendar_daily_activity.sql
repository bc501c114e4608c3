SELECT
    date_key,
    year(date_key)::INT AS calendar_year,
    quarter(date_key)::INT AS calendar_quarter,
    month(date_key)::INT AS month_number,
    monthname(date_key) AS month_name,
    strftime(date_key, '%Y-%m') AS year_month,
    day(date_key)::INT AS day_of_month,
    dayname(date_key) AS day_name,
    isodow(date_key) >= 6 AS is_weekend,
    (SELECT count(*) FROM fact_payments WHERE transaction_timestamp::DATE = date_key)
        AS total_attempts,
    (
        SELECT count(*) FROM fact_payments
        WHERE transaction_timestamp::DATE = date_key
            AND lower(rtrim(authorisation_status, ' ')) = 'approved'
    ) AS approved_payments,
    (SELECT count(*) FROM fact_disputes WHERE dispute_date = date_key) AS disputes_opened,
    (SELECT count(*) FROM fact_disputes WHERE resolution_date = date_key) AS disputes_resolved
FROM (
    SELECT range::DATE AS date_key FROM range(DATE '2025-01-01', DATE '2026-04-01', INTERVAL 1 DAY)
)
