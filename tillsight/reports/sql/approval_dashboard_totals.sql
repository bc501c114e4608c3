SELECT
    payment_method,
    device_type,
    customer_segment,
    count(*) AS total_attempts,
    count(*) FILTER (approved) AS approved_payments,
    count(*) FILTER (declined) AS declined_payments,
    count(*) FILTER (fraud) AS fraud_payments,
    round(10000 * approved_payments / total_attempts) / 100 AS approval_rate_pct,
    round(10000 * fraud_payments / nullif(approved_payments, 0)) / 100 AS fraud_rate_pct
FROM (${reported_payments})
GROUP BY CUBE (payment_method, device_type, customer_segment)
HAVING count(*) > 0
