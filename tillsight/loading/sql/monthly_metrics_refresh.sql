WITH winners AS (${winning_payment_events}), touched AS (
    SELECT transaction_timestamp AS moment FROM winners
    UNION ALL
    SELECT transaction_timestamp FROM fact_payments SEMI JOIN winners USING (payment_id)
)
SELECT *, transaction_month IN (SELECT strftime(moment, '%Y-%m') FROM touched) AS restated
FROM (
    SELECT
        strftime(transaction_timestamp, '%Y-%m') AS transaction_month,
        currency,
        count(*) AS total_attempts,
        count(*) FILTER (approved) AS approved_payments,
        count(*) FILTER (confirmed_fraud = 1) AS fraud_payments,
        sum(if(approved, amount, 0))::DECIMAL(25, 2) AS approved_volume,
        sum(if(approved, processing_fee, 0))::DECIMAL(25, 2) AS gross_processing_revenue
    FROM (
        SELECT *, lower(rtrim(authorisation_status, ' ')) = 'approved' AS approved
        FROM (${payment_upsert})
    )
    GROUP BY ALL
)
