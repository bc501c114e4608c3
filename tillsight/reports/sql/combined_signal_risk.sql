SELECT
    country_mismatch_flag = 1 AS country_mismatch,
    is_new_device = 1 AS new_device,
    velocity_1h >= 3 AS high_velocity,
    country_mismatch_flag = 1 AND is_new_device = 1 AND velocity_1h >= 3 AS step_up,
    count(*) AS total_attempts,
    count(*) FILTER (approved) AS approved_payments,
    count(*) FILTER (authentication_used <> 1) AS unauthenticated_attempts,
    count(*) FILTER (fraud) AS fraud_payments,
    round(10000 * approved_payments / total_attempts) / 100 AS approval_rate_pct,
    round(10000 * fraud_payments / nullif(approved_payments, 0)) / 100 AS fraud_rate_pct
FROM (${reported_payments})
GROUP BY ALL
