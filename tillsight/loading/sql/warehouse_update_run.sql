WITH earlier AS (${monthly_performance}),
merged_payments AS (SELECT * EXCLUDE (last_event_id, row_state) FROM (${payment_upsert})),
merged_disputes AS (SELECT * EXCLUDE (last_event_id) FROM (${dispute_upsert})),
later AS (
    WITH fact_payments AS (FROM merged_payments), fact_disputes AS (FROM merged_disputes)
    FROM (${monthly_performance})
)
SELECT
    transaction_month, currency,
    coalesce(earlier.total_attempts, 0) AS previous_attempts,
    coalesce(earlier.total_losses, 0) AS previous_losses,
    coalesce(earlier.net_revenue, 0) AS previous_net_revenue,
    coalesce(later.total_attempts, 0) AS total_attempts,
    coalesce(later.disputed_payments, 0) AS disputed_payments,
    coalesce(later.gross_processing_revenue, 0) AS gross_processing_revenue,
    coalesce(later.total_losses, 0) AS total_losses,
    coalesce(later.net_revenue, 0) AS net_revenue,
    (coalesce(later.net_revenue, 0) - previous_net_revenue)::DECIMAL(25, 2) AS net_revenue_change
FROM earlier FULL JOIN later USING (transaction_month, currency)
