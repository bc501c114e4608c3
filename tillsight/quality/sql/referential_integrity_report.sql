WITH links(link_name) AS (
    VALUES ('payment_merchant'), ('payment_customer'), ('payment_currency'), ('payment_date'),
        ('dispute_payment'), ('dispute_date')
), uses(link_name, link, known) AS (
    SELECT 'payment_merchant', merchant_id, merchant_id IN (SELECT merchant_id FROM dim_merchants)
    FROM fact_payments
    UNION ALL
    SELECT 'payment_customer', customer_id, customer_id IN (SELECT customer_id FROM dim_customers)
    FROM fact_payments
    UNION ALL
    SELECT 'payment_currency', currency, currency IN (SELECT currency_code FROM dim_currency_rates)
    FROM fact_payments
    UNION ALL
    SELECT 'payment_date', day::VARCHAR, day BETWEEN '2025-01-01' AND '2026-03-31'
    FROM (SELECT transaction_timestamp::DATE AS day FROM fact_payments)
    UNION ALL
    SELECT 'dispute_payment', payment_id, payment_id IN (SELECT payment_id FROM fact_payments)
    FROM fact_disputes
    UNION ALL
    SELECT 'dispute_date', dispute_date::VARCHAR, dispute_date BETWEEN '2025-01-01' AND '2026-03-31'
    FROM fact_disputes
)
SELECT
    link_name,
    count(link) AS checked_rows,
    count(*) FILTER (NOT known) AS orphan_rows,
    count(DISTINCT link) FILTER (NOT known) AS missing_values
FROM links LEFT JOIN uses USING (link_name)
GROUP BY link_name
