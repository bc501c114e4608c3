SELECT
    * EXCLUDE (fault),
    if(fault IS NULL, 'accepted', 'quarantine') AS destination,
    fault AS reject_reason
FROM (
    SELECT DISTINCT
        *,
        CASE
            WHEN event_type IS NULL OR ${payment_has_null} THEN 'missing_value'
            WHEN event_type NOT IN ('created', 'updated') THEN 'event_type'
            WHEN amount <= 0 THEN 'amount'
            WHEN merchant_id NOT IN (SELECT merchant_id FROM dim_merchants) THEN 'unknown_merchant'
            WHEN customer_id NOT IN (SELECT customer_id FROM dim_customers) THEN 'unknown_customer'
        END AS fault
    FROM payment_events
)
