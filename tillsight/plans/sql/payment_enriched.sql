SELECT
    p.*,
    transaction_timestamp::DATE AS transaction_date,
    strftime(transaction_timestamp, '%Y-%m') AS transaction_month,
    merchant_name, industry, merchant_country, merchant_size,
    risk_category AS merchant_risk_category,
    platform_type, reserve_rate, expected_monthly_volume,
    c.* EXCLUDE (customer_id, usual_device_id),
    d.* EXCLUDE (payment_id),
    (lower(rtrim(authorisation_status, ' ')) = 'approved')::INT AS approved_flag,
    (lower(rtrim(authorisation_status, ' ')) = 'declined')::INT AS declined_flag,
    (dispute_id IS NOT NULL)::INT AS has_dispute,
    if(approved_flag = 1, amount, 0) AS approved_amount,
    if(approved_flag = 1, processing_fee, 0) AS gross_processing_revenue,
    if(confirmed_fraud = 1, coalesce(net_dispute_loss, amount), 0) AS modelled_fraud_loss,
    if(confirmed_fraud = 0, coalesce(net_dispute_loss, 0), 0) AS modelled_nonfraud_dispute_loss
FROM fact_payments p
JOIN dim_merchants m USING (merchant_id)
JOIN dim_customers c USING (customer_id)
LEFT JOIN fact_disputes d USING (payment_id)
