SELECT
    transaction_month,
    currency,
    count(*) AS total_attempts,
    count(*) FILTER (approved) AS approved_payments,
    count(*) FILTER (declined) AS declined_payments,
    round(10000 * approved_payments / total_attempts) / 100 AS approval_rate_pct,
    sum(approved_amount)::DECIMAL(25, 2) AS approved_volume,
    count(*) FILTER (fraud) AS fraud_payments,
    round(10000 * fraud_payments / nullif(approved_payments, 0)) / 100 AS fraud_rate_pct,
    count(*) FILTER (disputed) AS disputed_payments,
    round(10000 * disputed_payments / nullif(approved_payments, 0)) / 100 AS dispute_rate_pct,
    sum(revenue)::DECIMAL(25, 2) AS gross_processing_revenue,
    sum(fraud_loss)::DECIMAL(25, 2) AS fraud_losses,
    sum(loss - fraud_loss)::DECIMAL(25, 2) AS nonfraud_dispute_losses,
    sum(loss)::DECIMAL(25, 2) AS total_losses,
    sum(revenue - loss)::DECIMAL(25, 2) AS net_revenue
FROM (${reported_payments})
GROUP BY ALL
ORDER BY transaction_month, currency
