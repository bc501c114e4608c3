WITH payments AS (${reported_payments}), methods AS (
    SELECT payment_method, count(*) AS attempts, count(*) FILTER (declined) AS declines
    FROM payments
    GROUP BY ALL
)
SELECT
    payment_method,
    decline_reason,
    CASE
        WHEN decline_reason IN ('Issuer Decline', 'Insufficient Funds', 'Invalid Details')
            THEN 'Issuer'
        WHEN decline_reason = 'Authentication Failed' THEN 'Authentication'
        WHEN decline_reason IN ('Risk Block', 'Velocity Limit') THEN 'Internal Risk'
        ELSE 'Other'
    END AS decline_source,
    count(*) AS declined_payments,
    round(10000 * count(*) / declines) / 100 AS share_of_declines_pct,
    round(10000 * count(*) / attempts) / 100 AS share_of_attempts_pct
FROM payments JOIN methods USING (payment_method)
WHERE declined
GROUP BY payment_method, decline_reason, declines, attempts
