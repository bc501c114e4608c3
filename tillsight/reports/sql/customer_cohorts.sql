WITH cohorts AS (
    SELECT strftime(account_created_at, '%Y-%m') AS cohort_month, count(*) AS cohort_size
    FROM dim_customers
    GROUP BY ALL
)
SELECT
    cohort_month,
    transaction_month,
    date_diff('month', account_created_at, transaction_date)::INT AS months_since_opening,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS active_share,
    count(*) AS total_attempts,
    count(*) FILTER (approved) AS approved_payments,
    count(*) FILTER (fraud) AS fraud_payments
FROM (${reported_payments}) JOIN cohorts ON cohort_month = strftime(account_created_at, '%Y-%m')
GROUP BY cohort_month, transaction_month, months_since_opening, cohort_size
