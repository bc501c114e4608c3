SELECT
    fields[1] AS customer_id,
    fields[2] AS customer_country,
    try_cast(fields[3] AS DATE) AS account_created_at,
    fields[4] AS customer_segment,
    try_cast(fields[5] AS INT) AS historical_orders,
    try_cast(fields[6] AS INT) AS historical_chargebacks,
    try_cast(fields[7] AS INT) AS email_age_days,
    fields[8] AS usual_device_id,
    try_cast(fields[9] AS DECIMAL(15, 2)) AS lifetime_value
FROM (${judged_lines})
WHERE entity = 'customers' AND reason IS NULL
