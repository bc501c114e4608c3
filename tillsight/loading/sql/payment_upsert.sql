WITH winners AS (${winning_payment_events})
SELECT
    * EXCLUDE (event_id, received_at, event_type),
    event_id AS last_event_id,
    if(payment_id IN (SELECT payment_id FROM fact_payments), 'replaced', 'inserted') AS row_state
FROM winners
UNION ALL
SELECT *, NULL, 'kept' FROM fact_payments ANTI JOIN winners USING (payment_id)
