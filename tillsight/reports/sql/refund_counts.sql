SELECT
    confirmed_fraud,
    refund_status,
    count(*) AS payments,
    count(*) / sum(count(*)) OVER (PARTITION BY confirmed_fraud) AS payment_share
FROM fact_payments
GROUP BY confirmed_fraud, refund_status
