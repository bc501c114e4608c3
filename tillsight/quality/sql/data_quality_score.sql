WITH judged AS (${judged_raw_payments})
SELECT
    transaction_month, checked_rows, clean_rows,
    (13 - coalesce(list_unique(flatten(offences)), 0))::INT AS rules_passed,
    clean_rows / nullif(checked_rows, 0) AS clean_share,
    rules_passed / 13 AS rule_share
FROM (
    SELECT
        coalesce(period, 'all') AS transaction_month,
        count(*) AS checked_rows,
        count(*) FILTER (len(broken_rules) = 0) AS clean_rows,
        list(DISTINCT broken_rules) AS offences
    FROM (
        SELECT *, coalesce(strftime(transaction_timestamp, '%Y-%m'), 'unknown') AS period
        FROM judged
    )
    GROUP BY ROLLUP (period)
)
