WITH actual AS (
    SELECT
        CASE
            WHEN confirmed_fraud = 1 THEN 'Fraud'
            WHEN industry = 'Subscription Software' THEN 'Subscription'
            WHEN industry IN ('Travel', 'Ticketing') THEN 'Travel and Ticketing'
            ELSE 'Other'
        END AS payment_kind,
        dispute_reason,
        count(*) AS disputes
    FROM fact_disputes
    JOIN fact_payments USING (payment_id)
    LEFT JOIN dim_merchants USING (merchant_id)
    GROUP BY ALL
)
SELECT
    *,
    sum(disputes) OVER (PARTITION BY dispute_reason) / sum(disputes) OVER () AS expected_share,
    disputes / sum(disputes) OVER (PARTITION BY payment_kind) AS actual_share
FROM actual
