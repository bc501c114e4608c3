SELECT
    industry,
    currency,
    count(*) FILTER (approved) AS approved_payments,
    count(*) FILTER (fraud) AS fraud_payments,
    round(10000 * fraud_payments / nullif(approved_payments, 0)) / 100 AS fraud_rate_pct,
    sum(fraud_loss)::DECIMAL(25, 2) AS fraud_losses
FROM (${reported_payments})
GROUP BY ALL
ORDER BY currency, fraud_rate_pct DESC NULLS LAST
