SELECT
    payment_id,
    velocity_1h,
    least(
        100,
        5 + coalesce(risk_category_points, 0)
        + 15 * is_new_device + 8 * is_new_customer + 7 * is_cross_border
        + 20 * country_mismatch_flag + if(velocity_1h >= 3, 18, 0)
        + if(historical_chargebacks > 0, 12, 0) + 8 * high_amount_flag
        + high_risk_industry_flag * if(october_flag = 1, 10, 5)
    ) AS risk_score,
    CASE WHEN risk_score >= 80 THEN 'Block' WHEN risk_score >= 60 THEN 'Review' ELSE 'Approve' END
        AS decision,
    if(risk_score >= 30 AND payment_method <> 'Bank Transfer', 1, 0) AS authentication_required
FROM (SELECT DISTINCT * FROM unscored_attempts)
LEFT JOIN dim_customers USING (customer_id)
JOIN (${attempt_risk_signals}) USING (payment_id)
JOIN (${customer_velocity}) USING (payment_id)
