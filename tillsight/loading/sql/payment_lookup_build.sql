SELECT
    access_path, access_key,
    count(*) AS payments,
    min(transaction_timestamp) AS first_transaction,
    max(transaction_timestamp) AS last_transaction
FROM (
    SELECT
        unnest(['month', 'merchant', 'customer']) AS access_path,
        unnest([strftime(transaction_timestamp, '%Y-%m'), merchant_id, customer_id]) AS access_key,
        transaction_timestamp
    FROM fact_payments
)
GROUP BY ALL
