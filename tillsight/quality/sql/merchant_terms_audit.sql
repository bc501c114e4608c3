WITH readings AS (
    SELECT merchant_id, 'expected_monthly_volume' AS measure, merchant_size AS class_name,
        expected_monthly_volume::DOUBLE AS value, true AS by_factors
    FROM dim_merchants
    UNION ALL
    SELECT merchant_id, 'reserve_rate', risk_category, reserve_rate::DOUBLE, false
    FROM dim_merchants
)
${class_misfits}
