SELECT payment_id FROM fact_payments
UNION
SELECT payment_id FROM payment_events WHERE payment_id IS NOT NULL
