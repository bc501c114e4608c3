SELECT
    currency,
    gross_processing_revenue AS gross_revenue,
    total_losses,
    net_revenue,
    (gross_revenue - total_losses - net_revenue)::DECIMAL(25, 2) AS reconciliation_difference
FROM (${overall_performance})
ORDER BY currency
