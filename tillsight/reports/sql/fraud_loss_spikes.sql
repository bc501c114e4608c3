SELECT
    currency, transaction_month, fraud_losses, other_months_median,
    if(other_months_median > 0, fraud_losses / other_months_median, NULL) AS spike_ratio,
    loss_rank,
    coalesce(spike_ratio >= 2, false) AS is_spike
FROM (
    SELECT
        *,
        (median(fraud_losses::DECIMAL(26, 3)) OVER (
            PARTITION BY currency
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ))::DOUBLE AS other_months_median,
        (rank() OVER (PARTITION BY currency ORDER BY fraud_losses DESC))::INT AS loss_rank
    FROM (${monthly_performance})
)
