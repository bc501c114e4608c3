SELECT
    d.event_id AS dispute_event_id,
    p.event_id AS payment_event_id,
    dispute_id, d.payment_id, dispute_outcome, disputed_amount, merchant_id, amount,
    (dispute_created_at::DATE - transaction_timestamp::DATE)::INT AS days_to_dispute
FROM (SELECT DISTINCT * FROM dispute_events) d
LEFT JOIN (${created_payments}) p
    ON d.payment_id = p.payment_id
    AND dispute_created_at::DATE - transaction_timestamp::DATE BETWEEN 1 AND 60
