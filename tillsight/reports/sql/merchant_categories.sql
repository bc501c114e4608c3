SELECT
    merchant_id, currency, approved_volume, fraud_rate_pct, net_revenue, volume_growth_pct,
    CASE
        WHEN net_revenue < 0 THEN 'Unprofitable'
        WHEN fraud_rate_pct >= 2 THEN 'High Risk'
        WHEN approved_volume >= 100000 THEN 'Strategic'
        WHEN volume_growth_pct >= 20 THEN 'Growing'
        ELSE 'Monitor'
    END AS merchant_category
FROM (${merchant_performance})
