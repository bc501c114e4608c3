SELECT
    dispute_reason,
    dispute_status,
    count(*) AS disputes,
    avg(to_open) AS mean_days_to_dispute,
    avg(to_resolve) AS mean_days_to_resolve,
    count(*) FILTER (to_open < 1 OR to_open > 60) AS opened_outside_window,
    count(*) FILTER (to_resolve < 7 OR to_resolve > 45) AS resolved_outside_window
FROM (
    SELECT
        *,
        dispute_date - transaction_timestamp::DATE AS to_open,
        resolution_date - dispute_date AS to_resolve
    FROM fact_disputes LEFT JOIN fact_payments USING (payment_id)
)
GROUP BY ALL
