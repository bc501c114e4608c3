SELECT
    country_mismatch_flag,
    if(country_mismatch_flag = 1, 'Country Mismatch', 'Countries Match') AS country_match_status,
    count(*) AS total_attempts,
    count(*) FILTER (approved) AS approved_payments,
    round(10000 * approved_payments / total_attempts) / 100 AS approval_rate_pct,
    round(100 * sum(risk_score) / total_attempts) / 100 AS average_risk_score,
    count(*) FILTER (fraud) AS fraud_payments,
    round(10000 * fraud_payments / nullif(approved_payments, 0)) / 100 AS fraud_rate_pct,
    count(*) FILTER (disputed) AS disputed_payments,
    round(10000 * disputed_payments / nullif(approved_payments, 0)) / 100 AS dispute_rate_pct
FROM (${reported_payments})
GROUP BY ALL
ORDER BY country_mismatch_flag DESC
