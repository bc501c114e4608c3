WITH signals(signal_name) AS (
    VALUES ('new_device'), ('new_customer'), ('cross_border'), ('country_mismatch'),
        ('high_velocity')
), readings AS (
    UNPIVOT (
        SELECT
            approved, fraud,
            is_new_device = 1 AS new_device,
            is_new_customer = 1 AS new_customer,
            is_cross_border = 1 AS cross_border,
            country_mismatch_flag = 1 AS country_mismatch,
            velocity_1h >= 3 AS high_velocity
        FROM (${reported_payments})
    ) ON COLUMNS(* EXCLUDE (approved, fraud)) INTO NAME signal_name VALUE present
)
SELECT
    signal_name,
    count(*) FILTER (approved AND present) AS approved_with,
    count(*) FILTER (approved AND NOT present) AS approved_without,
    count(*) FILTER (fraud AND present) AS fraud_with,
    count(*) FILTER (fraud AND NOT present) AS fraud_without,
    fraud_with / nullif(approved_with, 0) AS fraud_rate_with,
    fraud_without / nullif(approved_without, 0) AS fraud_rate_without,
    fraud_rate_with / nullif(fraud_rate_without, 0) AS lift
FROM signals LEFT JOIN readings USING (signal_name)
GROUP BY signal_name
