SELECT
    merchant_id,
    root / nullif(sum(root) OVER (), 0) AS planned_share,
    attempts,
    attempts / nullif(sum(attempts) OVER (), 0) AS actual_share
FROM (
    SELECT
        merchant_id,
        sqrt(greatest(expected_monthly_volume, 0)) AS root,
        count(payment_id) AS attempts
    FROM dim_merchants LEFT JOIN fact_payments USING (merchant_id)
    GROUP BY ALL
)
