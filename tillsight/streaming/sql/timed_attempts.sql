SELECT DISTINCT payment_id, customer_id, transaction_timestamp AS tried_at, amount
FROM unscored_attempts
WHERE customer_id IS NOT NULL AND transaction_timestamp IS NOT NULL
