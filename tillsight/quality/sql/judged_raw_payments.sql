SELECT
    p.*,
    list_filter(
        ${broken_row_rules} || [
            if(m.merchant_id IS NULL, 'unknown_merchant', NULL),
            if(c.customer_id IS NULL, 'unknown_customer', NULL),
            if(transaction_timestamp < account_created_at, 'before_account', NULL)
        ],
        lambda name: name IS NOT NULL
    ) AS broken_rules
FROM raw_payments p
LEFT JOIN dim_merchants m USING (merchant_id)
LEFT JOIN dim_customers c USING (customer_id)
