SELECT
    merchant_id, currency, transaction_month,
    count(*) AS total_attempts,
    sum(approved_amount)::DECIMAL(25, 2) AS approved_volume,
    expected_monthly_volume,
    (approved_volume - expected_monthly_volume)::DECIMAL(25, 2) AS volume_gap,
    if(expected_monthly_volume > 0, approved_volume::DOUBLE / expected_monthly_volume, NULL)
        AS attainment
FROM (${reported_payments})
GROUP BY merchant_id, currency, transaction_month, expected_monthly_volume
