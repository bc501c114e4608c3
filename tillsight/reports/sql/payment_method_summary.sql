SELECT
    payment_method,
    count(*) AS attempts,
    sum(approved_flag)::BIGINT AS approved,
    sum(approved_amount)::DECIMAL(25, 2) AS approved_volume,
    sum(confirmed_fraud)::BIGINT AS fraud,
    count(dispute_id) AS disputes,
    approved / attempts AS approval_rate,
    fraud / nullif(approved, 0) AS fraud_rate,
    disputes / nullif(approved, 0) AS dispute_rate
FROM (${payment_analysis})
GROUP BY payment_method
