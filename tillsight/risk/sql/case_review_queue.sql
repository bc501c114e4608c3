SELECT
    payment_id,
    row_number() OVER (ORDER BY risk_score DESC, amount DESC, transaction_timestamp, payment_id)
        AS queue_position,
    transaction_timestamp, merchant_id, merchant_name, customer_id, customer_segment, device_id,
    amount, currency, risk_score, authentication_result, authorisation_status,
    list_filter([
        if(is_new_device = 1, 'new_device', NULL),
        if(is_new_customer = 1, 'new_customer', NULL),
        if(is_cross_border = 1, 'cross_border', NULL),
        if(country_mismatch_flag = 1, 'country_mismatch', NULL),
        if(velocity_1h >= 3, 'high_velocity', NULL)
    ], lambda name: name IS NOT NULL) AS signals,
    (
        SELECT count(*) FROM fact_payments h
        WHERE h.customer_id = p.customer_id AND h.transaction_timestamp < p.transaction_timestamp
    ) AS prior_attempts,
    (
        SELECT count(*) FROM fact_payments h JOIN fact_disputes USING (payment_id)
        WHERE h.customer_id = p.customer_id AND h.transaction_timestamp < p.transaction_timestamp
            AND dispute_date < p.transaction_timestamp::DATE
    ) AS prior_disputes,
    (
        SELECT count(DISTINCT h.customer_id) FROM fact_payments h
        WHERE h.device_id = p.device_id AND h.transaction_timestamp < p.transaction_timestamp
            AND h.customer_id <> p.customer_id
    ) AS prior_device_customers
FROM (FROM fact_payments WHERE decision = 'Review') p
LEFT JOIN dim_merchants USING (merchant_id)
LEFT JOIN dim_customers USING (customer_id)
