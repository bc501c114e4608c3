SELECT DISTINCT
    payment_id,
    merchant_id,
    amount,
    CASE
        WHEN merchant_country IN ('FR', 'DE', 'NL', 'IE', 'ES', 'IT') THEN 'EUR'
        ELSE MAP {'GB': 'GBP', 'US': 'USD', 'CA': 'CAD', 'AU': 'AUD'}[merchant_country]
    END AS currency,
    round(amount::DECIMAL(25, 2) * 0.014 + 0.20, 2)::DECIMAL(15, 2) AS processing_fee
FROM unscored_attempts LEFT JOIN dim_merchants USING (merchant_id)
