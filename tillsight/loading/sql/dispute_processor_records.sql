SELECT
    dispute_id,
    payment_id,
    dispute_date::TIMESTAMP AS dispute_created_at,
    dispute_reason,
    disputed_amount,
    (SELECT currency FROM fact_payments p WHERE p.payment_id = d.payment_id) AS currency,
    dispute_fee,
    CASE d.dispute_status WHEN 'Pending' THEN 'Open' ELSE 'Closed' END AS dispute_status,
    d.dispute_status AS dispute_outcome,
    resolution_date::TIMESTAMP AS resolved_at
FROM fact_disputes d
