SELECT
    transaction_month,
    count(*) AS total_attempts,
    count(*) FILTER (currency_code IS NULL) AS unconverted_attempts,
    round(sum(approved_amount * rate), 2)::DECIMAL(25, 2) AS approved_volume_gbp,
    round(sum(revenue * rate), 2)::DECIMAL(25, 2) AS gross_revenue_gbp,
    round(sum(coalesce(disputed_amount, 0) * rate), 2)::DECIMAL(25, 2) AS disputed_amount_gbp,
    round(sum(coalesce(dispute_fee, 0) * rate), 2)::DECIMAL(25, 2) AS dispute_fees_gbp,
    round(sum(fraud_loss * rate), 2)::DECIMAL(25, 2) AS fraud_losses_gbp,
    round(sum(loss * rate), 2)::DECIMAL(25, 2) AS total_losses_gbp,
    round(sum((revenue - loss) * rate), 2)::DECIMAL(25, 2) AS net_revenue_gbp
FROM (
    SELECT *, coalesce(gbp_conversion_rate, 0)::DECIMAL(19, 6) AS rate
    FROM (${reported_payments}) LEFT JOIN dim_currency_rates ON currency = currency_code
)
GROUP BY ALL
