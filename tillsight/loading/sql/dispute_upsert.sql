WITH winners AS (
    SELECT DISTINCT ON (payment_id) * FROM dispute_events
    WHERE payment_id IN (${known_payment_ids})
        AND (dispute_id || dispute_created_at || dispute_reason || disputed_amount || dispute_fee)
            IS NOT NULL
        AND dispute_outcome IN ('Pending', 'Won', 'Lost')
    ORDER BY event_id DESC
)
SELECT
    dispute_id,
    payment_id,
    dispute_created_at::DATE AS dispute_date,
    dispute_reason, disputed_amount, dispute_fee,
    dispute_outcome AS dispute_status,
    if(dispute_outcome = 'Pending', NULL, resolved_at::DATE) AS resolution_date,
    if(dispute_outcome = 'Won', disputed_amount, 0) AS recovered_amount,
    (disputed_amount + dispute_fee - recovered_amount)::DECIMAL(17, 2) AS net_dispute_loss,
    event_id AS last_event_id
FROM winners
UNION ALL
SELECT *, NULL FROM fact_disputes ANTI JOIN winners USING (payment_id)
