SELECT
    received_date,
    rule_name,
    count(*) AS checked_events,
    count(*) FILTER (list_contains(broken, rule_name)) AS violations
FROM (
    SELECT
        received_at::DATE AS received_date,
        ${broken_row_rules} AS broken,
        unnest(${row_rule_names}) AS rule_name
    FROM (SELECT DISTINCT * FROM payment_events)
)
GROUP BY ALL
