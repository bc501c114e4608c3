SELECT
    transaction_month,
    count(*) AS total_attempts,
    count(*) FILTER (approved) AS approved_payments,
    count(*) FILTER (fraud) AS fraud_payments,
    round(10000 * fraud_payments / nullif(approved_payments, 0)) / 100 AS fraud_rate_pct,
    round(100 * sum(risk_score) / total_attempts) / 100 AS average_risk_score
FROM (${reported_payments})
GROUP BY ALL
ORDER BY transaction_month
