WITH readings AS (
    UNPIVOT (
        SELECT 'dim_merchants' AS table_name, * FROM dim_merchants
        UNION ALL BY NAME
        SELECT 'dim_customers' AS table_name, * FROM dim_customers
        UNION ALL BY NAME
        SELECT 'fact_disputes' AS table_name, * FROM fact_disputes
    )
    ON industry, merchant_country, merchant_size, risk_category, platform_type, customer_country,
        customer_segment, dispute_reason, dispute_status
    INTO NAME column_name VALUE category_value
)
SELECT
    table_name,
    column_name,
    category_value,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS row_share,
    list_contains(MAP {
        'industry': [
            'Fashion', 'Electronics', 'Travel', 'Digital Products', 'Gaming', 'Food Delivery',
            'Subscription Software', 'Ticketing', 'Marketplace'
        ],
        'merchant_country': ['GB', 'US', 'FR', 'DE', 'NL', 'IE', 'ES', 'IT', 'CA', 'AU'],
        'merchant_size': ['Small', 'Medium', 'Enterprise'],
        'risk_category': ['Low', 'Medium', 'High'],
        'platform_type': ['Direct', 'Marketplace', 'Subscription'],
        'customer_country': ['GB', 'US', 'FR', 'DE', 'NL', 'IE', 'ES', 'IT', 'CA', 'AU'],
        'customer_segment': ['New', 'Occasional', 'Returning', 'Loyal'],
        'dispute_reason': [
            'Fraudulent', 'Product Not Received', 'Product Unacceptable', 'Duplicate Payment',
            'Subscription Cancelled', 'Processing Error'
        ],
        'dispute_status': ['Won', 'Lost', 'Pending']
    }[column_name], category_value) AS is_documented
FROM readings
GROUP BY table_name, column_name, category_value
