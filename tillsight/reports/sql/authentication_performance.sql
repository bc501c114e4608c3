SELECT
    authentication_used,
    if(authentication_used = 1, 'Authentication Used', 'Authentication Not Used')
        AS authentication_status,
    authentication_result,
    count(*) AS total_attempts,
    count(*) FILTER (approved) AS approved_payments,
    round(10000 * approved_payments / total_attempts) / 100 AS approval_rate_pct,
    round(100 * sum(risk_score) / total_attempts) / 100 AS average_risk_score,
    count(*) FILTER (fraud) AS fraud_payments,
    round(10000 * fraud_payments / nullif(approved_payments, 0)) / 100 AS fraud_rate_pct
FROM (${reported_payments})
GROUP BY ALL
ORDER BY authentication_used DESC, authentication_result
