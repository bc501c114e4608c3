SELECT check_name, violations, checked_rows
FROM (
    UNPIVOT (
        SELECT
            count(*) AS checked_rows,
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_payments))
                AS duplicate_row,
            count(*) - count(*) FILTER (year(transaction_timestamp) = 2025) AS outside_year,
            count(*) - count(*) FILTER (
                processing_fee - amount::DECIMAL(25, 2) * 0.014 BETWEEN 0.195 AND 0.205
            ) AS wrong_fee,
            count(*) FILTER (
                p.authentication_used = 1
                AND coalesce(authentication_result, '') NOT IN ('Successful', 'Failed')
            ) AS authentication_outcome,
            count(*) - count(*) FILTER (p.is_new_device IN (0, 1)) AS is_new_device,
            count(*) - count(*) FILTER (p.is_new_customer IN (0, 1)) AS is_new_customer,
            count(*) - count(*) FILTER (p.is_cross_border IN (0, 1)) AS is_cross_border,
            count(*) - count(*) FILTER (p.country_mismatch_flag IN (0, 1)) AS country_mismatch_flag,
            count(*) - count(*) FILTER (p.authentication_used IN (0, 1)) AS authentication_used,
            count(*) - count(*) FILTER (p.confirmed_fraud IN (0, 1)) AS confirmed_fraud
        FROM raw_payments p
    ) ON COLUMNS(* EXCLUDE checked_rows) INTO NAME check_name VALUE violations
)
