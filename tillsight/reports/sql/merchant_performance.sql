SELECT
    merchant_id, merchant_name, industry, merchant_country, merchant_size, merchant_risk_category,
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
    sum(loss)::DECIMAL(25, 2) AS total_losses,
    sum(revenue - loss)::DECIMAL(25, 2) AS net_revenue,
    sum(if(month(transaction_date) <= 6, approved_amount, 0))::DECIMAL(25, 2) AS first_half_volume,
    sum(if(month(transaction_date) > 6, approved_amount, 0))::DECIMAL(25, 2) AS second_half_volume,
    round(
        (1000000 * (second_half_volume - first_half_volume))::HUGEINT
        / nullif((100 * first_half_volume)::HUGEINT, 0)
    ) / 100 AS volume_growth_pct
FROM (${reported_payments})
GROUP BY 1, 2, 3, 4, 5, 6, 7
