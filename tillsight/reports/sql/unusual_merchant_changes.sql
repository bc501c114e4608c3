WITH periods AS (
    SELECT
        merchant_id, merchant_name, industry, currency,
        count(*) FILTER (quarter(transaction_date) < 4) AS early,
        count(*) FILTER (quarter(transaction_date) < 4 AND approved) AS early_approved,
        count(*) FILTER (quarter(transaction_date) = 4) AS late,
        count(*) FILTER (quarter(transaction_date) = 4 AND approved) AS late_approved
    FROM (${reported_payments})
    GROUP BY ALL
)
SELECT
    merchant_id, merchant_name, industry, currency,
    early AS jan_to_sep_attempts,
    round(10000 * early_approved / early) / 100 AS jan_to_sep_approval_rate_pct,
    late AS oct_to_dec_attempts,
    round(10000 * late_approved / late) / 100 AS oct_to_dec_approval_rate_pct,
    round(10000 * (late_approved * early - early_approved * late)::HUGEINT / (early * late)) / 100
        AS approval_rate_change_pct_points
FROM periods
WHERE early >= 30 AND late >= 10
ORDER BY approval_rate_change_pct_points, merchant_id, currency
LIMIT 20
