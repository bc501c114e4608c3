SELECT
    merchant_country,
    currency,
    count(*) AS total_attempts,
    count(*) FILTER (approved) AS approved_payments,
    count(*) FILTER (declined) AS declined_payments,
    round(10000 * approved_payments / total_attempts) / 100 AS approval_rate_pct,
    sum(approved_amount)::DECIMAL(25, 2) AS approved_volume,
    sum(revenue)::DECIMAL(25, 2) AS gross_processing_revenue,
    sum(loss)::DECIMAL(25, 2) AS total_losses,
    sum(revenue - loss)::DECIMAL(25, 2) AS net_revenue
FROM (${reported_payments})
GROUP BY ALL
ORDER BY approved_volume DESC
