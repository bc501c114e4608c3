SELECT
    customer_id,
    time_bucket(INTERVAL 5 MINUTE, tried_at) - to_minutes(5 * steps_back) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS attempts,
    min(tried_at) AS first_attempt,
    max(tried_at) AS last_attempt
FROM (SELECT *, unnest(range(12)) AS steps_back FROM (${timed_attempts}))
GROUP BY customer_id, window_start
HAVING count(*) >= 3
