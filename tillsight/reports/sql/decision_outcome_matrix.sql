SELECT
    decision,
    count(*) AS total_attempts,
    count(*) FILTER (approved) AS approved_payments,
    count(*) FILTER (declined) AS declined_payments,
    count(*) FILTER (NOT approved AND NOT declined) AS other_payments,
    round(10000 * approved_payments / total_attempts) / 100 AS approval_rate_pct,
    round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS decision_share_pct
FROM (${reported_payments})
GROUP BY decision
