WITH offences AS (SELECT unnest(broken_rules) AS broken FROM (${judged_raw_payments})), rules AS (
    SELECT unnest(${row_rule_names} || ['unknown_merchant', 'unknown_customer', 'before_account'])
        AS rule_name
)
SELECT *, (SELECT count(*) FROM raw_payments) AS checked_rows, violations = 0 AS passed
FROM (
    SELECT rule_name, count(broken) AS violations
    FROM rules LEFT JOIN offences ON broken = rule_name
    GROUP BY rule_name
    UNION ALL
    SELECT
        'duplicate_id',
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT payment_id FROM raw_payments))
    FROM raw_payments
)
