SELECT
    p.*,
    m.* EXCLUDE (merchant_id, onboarding_date),
    c.* EXCLUDE (customer_id),
    dispute_id,
    dispute_date::TIMESTAMP AS dispute_created_at,
    coalesce(d.dispute_reason, 'No Dispute') AS dispute_reason,
    coalesce(d.disputed_amount, 0) AS disputed_amount,
    coalesce(d.dispute_fee, 0) AS dispute_fee,
    coalesce(d.dispute_status, 'No Dispute') AS dispute_status,
    resolution_date, recovered_amount, net_dispute_loss,
    strftime(transaction_timestamp, '%Y-%m') AS transaction_month,
    (authorisation_status = 'Approved')::INT AS approved_flag,
    (authorisation_status = 'Declined')::INT AS declined_flag,
    (dispute_id IS NOT NULL)::INT AS has_dispute,
    if(approved_flag = 1, amount, 0) AS approved_amount,
    if(confirmed_fraud = 1, amount, 0) AS fraud_amount,
    if(approved_flag = 1, processing_fee, 0) AS gross_processing_revenue
FROM fact_payments p
LEFT JOIN dim_merchants m USING (merchant_id)
LEFT JOIN dim_customers c USING (customer_id)
LEFT JOIN fact_disputes d USING (payment_id)
