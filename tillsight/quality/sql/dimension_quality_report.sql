SELECT table_name, rule_name, violations, checked_rows
FROM (
    UNPIVOT (
        SELECT
            'dim_merchants' AS table_name,
            count(*) AS checked_rows,
            count(*) - count(DISTINCT m.merchant_id) AS merchant_id,
            count(*) FILTER (m.reserve_rate < 0 OR m.reserve_rate > 1) AS reserve_rate,
            count(*) FILTER (m.expected_monthly_volume <= 0) AS expected_monthly_volume,
            count(*) FILTER (m.onboarding_date >= DATE '2025-01-01') AS onboarding_date
        FROM dim_merchants m
        UNION ALL BY NAME
        SELECT
            'dim_customers' AS table_name,
            count(*) AS checked_rows,
            count(*) - count(DISTINCT c.customer_id) AS customer_id,
            count(*) FILTER (c.historical_orders < 0) AS historical_orders,
            count(*) FILTER (c.historical_chargebacks < 0) AS historical_chargebacks,
            count(*) FILTER (c.email_age_days < 0) AS email_age_days,
            count(*) FILTER (c.lifetime_value < 0) AS lifetime_value,
            count(*) FILTER (c.account_created_at > DATE '2025-12-31') AS account_created_at
        FROM dim_customers c
    ) ON COLUMNS(* EXCLUDE (table_name, checked_rows)) INTO NAME rule_name VALUE violations
)
