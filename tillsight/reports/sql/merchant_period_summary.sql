SELECT
    merchant_id,
    if(transaction_timestamp < TIMESTAMP '2025-10-01', 'Jan-Sep', 'Oct-Dec') AS period,
    count(*) AS attempts,
    count(*) FILTER (authorisation_status = 'Approved') AS approved,
    count(*) FILTER (authentication_result = 'Failed') AS authentication_failures,
    sum(p.confirmed_fraud)::BIGINT AS confirmed_fraud,
    approved / attempts AS approval_rate,
    authentication_failures / attempts AS authentication_failure_rate,
    sum(p.confirmed_fraud) / attempts AS fraud_per_attempt,
    sum(p.confirmed_fraud) / nullif(approved, 0) AS fraud_rate
FROM fact_payments p
GROUP BY merchant_id, period
