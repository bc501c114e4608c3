SELECT
    fields[1] AS payment_id,
    try_cast(fields[2] AS TIMESTAMP) AS transaction_timestamp,
    fields[3] AS merchant_id,
    fields[4] AS customer_id,
    try_cast(fields[5] AS DECIMAL(15, 2)) AS amount,
    fields[6] AS currency,
    try_cast(fields[7] AS DECIMAL(15, 2)) AS processing_fee,
    fields[8] AS payment_method,
    fields[9] AS card_type,
    fields[10] AS card_network,
    fields[11] AS issuer_country,
    fields[12] AS billing_country,
    fields[13] AS ip_country,
    fields[14] AS device_type,
    fields[15] AS device_id,
    try_cast(fields[16] AS INT) AS is_new_device,
    try_cast(fields[17] AS INT) AS is_new_customer,
    try_cast(fields[18] AS INT) AS is_cross_border,
    try_cast(fields[19] AS INT) AS country_mismatch_flag,
    try_cast(fields[20] AS INT) AS velocity_1h,
    try_cast(fields[21] AS INT) AS authentication_used,
    fields[22] AS authentication_result,
    try_cast(fields[23] AS INT) AS risk_score,
    fields[24] AS decision,
    fields[25] AS authorisation_status,
    fields[26] AS decline_reason,
    try_cast(fields[27] AS INT) AS confirmed_fraud,
    fields[28] AS refund_status
FROM (${judged_lines})
WHERE entity = 'payments' AND reason IS NULL
