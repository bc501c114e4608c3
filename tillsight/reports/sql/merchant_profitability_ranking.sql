SELECT
    merchant_id, merchant_name, industry, merchant_country, currency,
    total_attempts, approval_rate_pct, approved_volume, fraud_rate_pct, dispute_rate_pct,
    gross_processing_revenue, total_losses, net_revenue, volume_growth_pct,
    row_number() OVER (PARTITION BY currency ORDER BY net_revenue DESC, merchant_id) AS profit_rank
FROM (${merchant_performance})
ORDER BY currency, profit_rank
