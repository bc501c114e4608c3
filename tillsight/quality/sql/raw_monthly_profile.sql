SELECT
    strftime(transaction_timestamp, '%Y-%m') AS transaction_month,
    min(transaction_timestamp) AS first_transaction,
    max(transaction_timestamp) AS last_transaction,
    count(payment_id) AS attempts,
    coalesce(sum(amount), 0)::DECIMAL(25, 2) AS total_amount,
    count(*) FILTER (authorisation_status = 'Approved') / count(*) AS approval_rate,
    avg(confirmed_fraud) AS fraud_rate
FROM raw_payments
WHERE transaction_timestamp IS NOT NULL
GROUP BY ALL
