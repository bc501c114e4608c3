WITH terms AS (
    SELECT
        *,
        risk_score::BIGINT AS score,
        (is_new_device = 1)::INT AS new_device,
        (country_mismatch_flag = 1)::INT AS mismatch,
        (velocity_1h >= 3)::INT AS fast,
        (authentication_result = 'Failed')::INT AS failed,
        (authentication_result = 'Successful')::INT AS passed,
        if(is_high_risk = 1, 1, 0) AS risky,
        (month(transaction_timestamp) = 10)::INT AS october,
        0.97 - 0.10 * new_device - 0.16 * mismatch - 0.003 * greatest(score - 40, 0) AS will_pass,
        0.975 - 0.002 * score - 0.48 * failed + 0.02 * passed AS will_be_approved,
        0.001 + 0.0001 * score + 0.003 * new_device + 0.006 * mismatch + 0.005 * fast
            + risky * (0.002 + 0.02 * october) AS will_be_fraud,
        authentication_used = 1 AS challenged,
        authorisation_status = 'Approved' AS approved
    FROM fact_payments
    LEFT JOIN dim_merchants USING (merchant_id)
    LEFT JOIN industry_limits USING (industry)
)
SELECT
    merchant_id,
    sum(if(challenged, greatest(0.25, least(0.99, will_pass)), 0))::DOUBLE
        AS expected_authenticated,
    count(*) FILTER (challenged AND passed = 1) AS actual_authenticated,
    sum(if(decision = 'Block', 0, greatest(0.03, least(0.995, will_be_approved))))::DOUBLE
        AS expected_approved,
    count(*) FILTER (approved) AS actual_approved,
    sum(if(approved, greatest(0, least(0.2, will_be_fraud)), 0))::DOUBLE AS expected_fraud,
    count(*) FILTER (approved AND confirmed_fraud = 1) AS actual_fraud
FROM terms
GROUP BY merchant_id
