WITH analysis AS (${payment_analysis}), months AS (${monthly_summary})
SELECT *, actual = expected AS passed
FROM (
    SELECT 'row_count', count(*), (SELECT count(*) FROM fact_payments) FROM analysis
    UNION ALL
    SELECT 'unique_ids', count(DISTINCT payment_id), count(*) FROM analysis
    UNION ALL
    SELECT 'merchant_present', count(merchant_name), count(*) FROM analysis
    UNION ALL
    SELECT 'customer_present', count(customer_segment), count(*) FROM analysis
    UNION ALL
    SELECT 'disputes_attached', count(dispute_id), (SELECT count(*) FROM fact_disputes)
    FROM analysis
    UNION ALL
    SELECT 'attempts_identity', count(*) FILTER (approved_flag + declined_flag = 1), count(*)
    FROM analysis
    UNION ALL
    SELECT 'month_count', count(*), 12 FROM months
    UNION ALL
    SELECT
        'rates_in_range',
        count(*) FILTER (
            approval_rate BETWEEN 0 AND 1
            AND fraud_rate BETWEEN 0 AND 1
            AND dispute_rate BETWEEN 0 AND 1
        ),
        count(*)
    FROM months
) checks(check_name, actual, expected)
