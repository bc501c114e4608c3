SELECT
    *,
    if(
        customer_id IS NULL OR transaction_timestamp IS NULL,
        NULL,
        count(*) OVER past_hour - count(*) OVER later_in_same_instant
    ) AS velocity_1h
FROM (SELECT DISTINCT payment_id, customer_id, transaction_timestamp FROM unscored_attempts)
WINDOW past_hour AS (
    PARTITION BY customer_id ORDER BY transaction_timestamp RANGE INTERVAL 1 HOUR PRECEDING
), later_in_same_instant AS (
    PARTITION BY customer_id, transaction_timestamp ORDER BY payment_id
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
)
