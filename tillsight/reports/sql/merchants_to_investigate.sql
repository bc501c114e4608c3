SELECT
    merchant_id, merchant_name, industry, merchant_country, currency,
    total_attempts, approval_rate_pct, fraud_rate_pct, dispute_rate_pct, approved_volume,
    gross_processing_revenue, total_losses, net_revenue, volume_growth_pct,
    ['Unprofitable', 'High Risk', 'Low Approval', 'Declining Volume'][gravity]
        AS investigation_reason
FROM (
    SELECT *, list_position([
        net_revenue < 0,
        greatest(fraud_rate_pct, dispute_rate_pct) >= 2,
        approval_rate_pct < 85,
        volume_growth_pct <= -20
    ], true) AS gravity
    FROM (${merchant_performance})
)
WHERE gravity > 0
ORDER BY gravity, net_revenue
