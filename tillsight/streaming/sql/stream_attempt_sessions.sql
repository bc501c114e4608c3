WITH gaps AS (
    SELECT *, tried_at > lag(tried_at) OVER history + INTERVAL 30 MINUTE AS opens
    FROM (${timed_attempts})
    WINDOW history AS (PARTITION BY customer_id ORDER BY tried_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY tried_at) AS visit
    FROM gaps
)
SELECT
    customer_id,
    min(tried_at) AS session_start,
    max(tried_at) AS last_attempt,
    count(*) AS attempts,
    max(amount) AS largest_amount
FROM numbered
GROUP BY customer_id, visit
