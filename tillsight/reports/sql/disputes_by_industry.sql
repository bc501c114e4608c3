SELECT
    industry,
    currency,
    count(*) FILTER (approved) AS approved_payments,
    count(*) FILTER (disputed) AS disputed_payments,
    round(10000 * disputed_payments / nullif(approved_payments, 0)) / 100 AS dispute_rate_pct,
    sum(coalesce(net_dispute_loss, 0))::DECIMAL(25, 2) AS net_dispute_losses
FROM (${reported_payments})
GROUP BY ALL
ORDER BY currency, dispute_rate_pct DESC NULLS LAST
