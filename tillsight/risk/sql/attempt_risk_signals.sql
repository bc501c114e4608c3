SELECT DISTINCT
    payment_id,
    (transaction_timestamp::DATE - account_created_at)::INT AS customer_age_days,
    if(customer_age_days <= 90 OR historical_orders = 0, 1, 0) AS is_new_customer,
    if(device_id <> usual_device_id, 1, 0) AS is_new_device,
    if(issuer_country <> merchant_country, 1, 0) AS is_cross_border,
    if(issuer_country <> billing_country OR ip_country <> billing_country, 1, 0)
        AS country_mismatch_flag,
    if(amount > 0.65 * max_amount, 1, 0) AS high_amount_flag,
    if(is_high_risk = 1, 1, 0) AS high_risk_industry_flag,
    if(month(transaction_timestamp) = 10, 1, 0) AS october_flag,
    MAP {'Low': 0, 'Medium': 8, 'High': 16}[risk_category] AS risk_category_points
FROM unscored_attempts
LEFT JOIN dim_customers USING (customer_id)
LEFT JOIN dim_merchants USING (merchant_id)
LEFT JOIN industry_limits USING (industry)
