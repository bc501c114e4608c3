WITH merchants AS (
    FROM dim_merchants WHERE regexp_full_match(COLUMNS(*)::VARCHAR, '[^\r\n]+')
), customers AS (
    FROM dim_customers WHERE regexp_full_match(COLUMNS(*)::VARCHAR, '[^\r\n]+')
), payments AS (
    FROM (FROM fact_payments WHERE regexp_full_match(COLUMNS(*)::VARCHAR, '[^\r\n]+'))
    SEMI JOIN merchants USING (merchant_id) SEMI JOIN customers USING (customer_id)
    WHERE transaction_timestamp = date_trunc('second', transaction_timestamp)
), disputes AS (
    FROM (
        FROM fact_disputes
        WHERE regexp_full_match(COLUMNS(* EXCLUDE (resolution_date))::VARCHAR, '[^\r\n]+')
    ) SEMI JOIN payments USING (payment_id)
), counts(entity, row_count, given) AS (
    VALUES
        ('merchants', (SELECT count(*) FROM merchants), (SELECT count(*) FROM dim_merchants)),
        ('customers', (SELECT count(*) FROM customers), (SELECT count(*) FROM dim_customers)),
        ('payments', (SELECT count(*) FROM payments), (SELECT count(*) FROM fact_payments)),
        ('disputes', (SELECT count(*) FROM disputes), (SELECT count(*) FROM fact_disputes))
)
SELECT entity, row_count, given - row_count AS quarantined_count FROM counts
