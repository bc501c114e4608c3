SELECT
    currency,
    threshold::INT AS threshold,
    count(*) FILTER (blocked AND fraud) AS fraud_caught,
    sum(if(blocked, fraud_loss, 0))::DECIMAL(25, 2) AS fraud_loss_avoided,
    count(*) FILTER (blocked AND NOT fraud) AS good_blocked,
    sum(if(blocked AND NOT fraud, processing_fee, 0))::DECIMAL(25, 2) AS good_revenue_lost,
    fraud_caught / nullif(count(*) FILTER (approved AND fraud), 0) AS fraud_recall,
    good_blocked / nullif(count(*) FILTER (approved AND NOT fraud), 0) AS false_positive_rate,
    count(*) FILTER (approved AND NOT blocked) / count(*) AS approval_rate_after
FROM (
    SELECT *, approved AND risk_score >= threshold AS blocked
    FROM (
        SELECT
            currency, approved, fraud, fraud_loss, processing_fee, risk_score,
            unnest(range(101)) AS threshold
        FROM (${reported_payments})
    )
)
GROUP BY 1, 2
