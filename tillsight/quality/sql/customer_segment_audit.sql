WITH readings AS (
    SELECT customer_id, 'historical_orders' AS measure, customer_segment AS class_name,
        historical_orders::DOUBLE AS value, false AS by_factors
    FROM dim_customers
    UNION ALL
    SELECT customer_id, 'account_age_days', customer_segment,
        DATE '2025-12-31' - account_created_at, false
    FROM dim_customers
)
${class_misfits}
