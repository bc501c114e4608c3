WITH dim_merchants AS (${load_merchants}),
    dim_customers AS (${load_customers}),
    fact_payments AS (${load_payments}),
    fact_disputes AS (${load_disputes})
SELECT
    transaction_month, currency, total_attempts, approved_payments, fraud_payments,
    disputed_payments, approved_volume, gross_processing_revenue, total_losses, net_revenue
FROM (${monthly_performance})
