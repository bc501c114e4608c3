SELECT *, if(fraud_rate_pct >= 2, 'High Risk', 'Low Approval') AS alert_reason
FROM (
    SELECT
        merchant_id,
        transaction_timestamp::DATE AS transaction_date,
        merchant_name,
        count(*) AS total_attempts,
        count(*) FILTER (approved) AS approved_payments,
        count(*) FILTER (confirmed_fraud = 1) AS fraud_payments,
        round(10000 * approved_payments / total_attempts) / 100 AS approval_rate_pct,
        round(10000 * fraud_payments / nullif(approved_payments, 0)) / 100 AS fraud_rate_pct
    FROM (${created_payments}) JOIN dim_merchants USING (merchant_id)
    GROUP BY merchant_id, transaction_date, merchant_name
)
WHERE total_attempts >= 5 AND (fraud_rate_pct >= 2 OR approval_rate_pct < 85)
