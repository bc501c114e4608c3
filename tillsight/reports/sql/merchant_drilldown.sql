WITH payments AS (${reported_payments}), worst AS (
    SELECT merchant_id, currency
    FROM payments
    GROUP BY merchant_id, currency
    QUALIFY row_number() OVER (PARTITION BY currency ORDER BY sum(revenue - loss), merchant_id) = 1
)
SELECT
    payment_id, merchant_id, merchant_name, currency, transaction_timestamp, customer_id,
    customer_segment, amount, payment_method, risk_score, authorisation_status, confirmed_fraud,
    dispute_reason, dispute_status,
    revenue AS payment_revenue,
    loss::DECIMAL(15, 2) AS payment_loss
FROM payments JOIN worst USING (merchant_id, currency)
