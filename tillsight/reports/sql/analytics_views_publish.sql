SELECT
    view_name,
    currency,
    count(*) AS row_count,
    sum(attempts)::BIGINT AS total_attempts,
    sum(volume)::DECIMAL(25, 2) AS approved_volume,
    sum(net)::DECIMAL(25, 2) AS net_revenue
FROM (
    SELECT 'payment_enriched', currency, 1, approved_amount, revenue - loss
    FROM (${reported_payments})
    UNION ALL
    SELECT 'monthly_performance', currency, total_attempts, approved_volume, net_revenue
    FROM (${monthly_performance})
    UNION ALL
    SELECT 'merchant_performance', currency, total_attempts, approved_volume, net_revenue
    FROM (${merchant_performance})
) published(view_name, currency, attempts, volume, net)
GROUP BY ALL
