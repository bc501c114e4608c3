SELECT
    customer_id,
    (DATE '2025-12-31' - account_created_at)::INT AS account_age_days,
    email_age_days::BIGINT - account_age_days AS email_lead_days,
    least(0.08, 0.01 + 0.0005 * historical_orders)::DOUBLE AS chargeback_probability,
    historical_chargebacks > 0 AS has_chargebacks
FROM dim_customers
