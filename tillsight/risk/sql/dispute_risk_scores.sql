SELECT
    payment_id,
    industry,
    amount,
    middle::DOUBLE AS industry_median,
    if(amount > 3 * middle, 1, 0) AS unusually_high_amount,
    least(
        0.80,
        0.006 + if(confirmed_fraud = 1, 0.35, 0) + if(industry IN ('Travel', 'Ticketing'), 0.012, 0)
        + if(is_cross_border = 1, 0.008, 0) + if(historical_chargebacks > 0, 0.025, 0)
        + 0.015 * unusually_high_amount
    )::DOUBLE AS dispute_probability
FROM (
    SELECT
        *,
        if(industry IS NULL, NULL, median(amount::DECIMAL(26, 3)) OVER (PARTITION BY industry))
            AS middle
    FROM fact_payments
    LEFT JOIN dim_merchants USING (merchant_id)
    LEFT JOIN dim_customers USING (customer_id)
    WHERE lower(authorisation_status) IN ('approved', 'authorised', 'authorized')
)
