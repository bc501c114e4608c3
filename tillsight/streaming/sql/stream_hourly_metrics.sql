SELECT
    date_trunc('hour', transaction_timestamp) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    currency,
    count(*) AS total_attempts,
    count(*) FILTER (approved) AS approved_payments,
    count(*) FILTER (confirmed_fraud = 1) AS fraud_payments,
    coalesce(sum(amount) FILTER (approved), 0)::DECIMAL(25, 2) AS approved_volume,
    round(10000 * approved_payments / total_attempts) / 100 AS approval_rate_pct,
    round(10000 * fraud_payments / nullif(approved_payments, 0)) / 100 AS fraud_rate_pct
FROM (${created_payments})
GROUP BY window_start, currency
