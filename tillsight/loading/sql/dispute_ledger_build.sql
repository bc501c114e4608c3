SELECT
    dispute_id,
    payment_id,
    dispute_created_at::DATE AS dispute_date,
    dispute_reason, disputed_amount, dispute_fee,
    dispute_outcome AS dispute_status,
    resolved_at::DATE AS resolution_date,
    if(dispute_outcome = 'Won', disputed_amount, 0) AS recovered_amount,
    (disputed_amount + dispute_fee - recovered_amount)::DECIMAL(17, 2) AS net_dispute_loss,
    CASE
        WHEN (
            payment_id || dispute_created_at || dispute_reason || disputed_amount || currency
            || dispute_fee || evidence_submitted || e.dispute_status || dispute_outcome
        ) IS NULL THEN 'missing_value'
        WHEN disputed_amount <= 0 OR dispute_fee < 0 THEN 'amount'
        WHEN e.dispute_status || '/' || dispute_outcome
            NOT IN ('Open/Pending', 'Closed/Won', 'Closed/Lost') THEN 'status'
        WHEN e.dispute_status = 'Open' AND resolution_date IS NOT NULL THEN 'resolution'
        WHEN e.dispute_status = 'Closed' AND coalesce(resolution_date, dispute_date) <= dispute_date
            THEN 'resolution'
        WHEN currency NOT IN (SELECT currency_code FROM dim_currency_rates) THEN 'currency'
        WHEN payment_id NOT IN (${known_payment_ids}) THEN 'unknown_payment'
        WHEN dispute_id > min(dispute_id) OVER (PARTITION BY payment_id) THEN 'second_dispute'
    END AS problem
FROM (
    SELECT DISTINCT ON (dispute_id) * FROM dispute_events
    WHERE dispute_id IS NOT NULL
    ORDER BY event_id DESC
) e
