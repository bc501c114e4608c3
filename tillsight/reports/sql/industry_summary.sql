SELECT
    industry,
    count(*) AS payment_attempts,
    sum(approved_flag)::BIGINT AS approved_payments,
    sum(approved_amount)::DECIMAL(25, 2) AS approved_volume,
    sum(a.confirmed_fraud)::BIGINT AS confirmed_fraud,
    sum(a.fraud_amount)::DECIMAL(25, 2) AS fraud_amount,
    count(dispute_id) AS disputes,
    sum(a.gross_processing_revenue)::DECIMAL(25, 2) AS gross_processing_revenue,
    approved_payments / payment_attempts AS approval_rate,
    sum(a.confirmed_fraud) / nullif(approved_payments, 0) AS fraud_rate,
    disputes / nullif(approved_payments, 0) AS dispute_rate
FROM (${payment_analysis}) a
WHERE industry IS NOT NULL
GROUP BY industry
ORDER BY fraud_rate DESC NULLS LAST
