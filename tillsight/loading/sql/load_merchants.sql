SELECT
    fields[1] AS merchant_id,
    fields[2] AS merchant_name,
    fields[3] AS industry,
    fields[4] AS merchant_country,
    try_cast(fields[5] AS DATE) AS onboarding_date,
    fields[6] AS merchant_size,
    fields[7] AS risk_category,
    fields[8] AS platform_type,
    try_cast(fields[9] AS DECIMAL(8, 4)) AS reserve_rate,
    try_cast(fields[10] AS DECIMAL(15, 2)) AS expected_monthly_volume
FROM (${judged_lines})
WHERE entity = 'merchants' AND reason IS NULL
