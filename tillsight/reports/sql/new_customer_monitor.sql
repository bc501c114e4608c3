SELECT
    transaction_month,
    is_new_customer = 1 AS new_customer,
    count(*) AS total_attempts,
    count(*) FILTER (approved) AS approved_payments,
    count(*) FILTER (authentication_used = 1) AS authentication_attempts,
    count(*) FILTER (authentication_result = 'Failed') AS authentication_failures,
    round(10000 * approved_payments / total_attempts) / 100 AS approval_rate_pct,
    round(10000 * authentication_failures / total_attempts) / 100 AS authentication_failure_rate_pct
FROM (${reported_payments})
GROUP BY ALL
