SELECT report_name, row_count, attempts::BIGINT AS total_attempts
FROM (
    SELECT 'overall_performance', count(*), sum(total_attempts)
    FROM (${overall_performance})
    UNION ALL
    SELECT 'monthly_performance', count(*), sum(total_attempts)
    FROM (${monthly_performance})
    UNION ALL
    SELECT 'merchant_country_performance', count(*), sum(total_attempts)
    FROM (${merchant_country_performance})
    UNION ALL
    SELECT 'merchant_profitability_ranking', count(*), sum(total_attempts)
    FROM (${merchant_profitability_ranking})
    UNION ALL
    SELECT 'fraud_by_industry', count(*), NULL
    FROM (${fraud_by_industry})
    UNION ALL
    SELECT 'disputes_by_industry', count(*), NULL
    FROM (${disputes_by_industry})
    UNION ALL
    SELECT 'new_customer_risk', count(*), sum(total_attempts)
    FROM (${new_customer_risk})
    UNION ALL
    SELECT 'new_device_risk', count(*), sum(total_attempts)
    FROM (${new_device_risk})
    UNION ALL
    SELECT 'country_mismatch_risk', count(*), sum(total_attempts)
    FROM (${country_mismatch_risk})
    UNION ALL
    SELECT 'authentication_performance', count(*), sum(total_attempts)
    FROM (${authentication_performance})
    UNION ALL
    SELECT 'payment_method_performance', count(*), sum(total_attempts)
    FROM (${payment_method_performance})
    UNION ALL
    SELECT 'monthly_fraud_trend', count(*), sum(total_attempts)
    FROM (${monthly_fraud_trend})
    UNION ALL
    SELECT 'unusual_merchant_changes', count(*), NULL
    FROM (${unusual_merchant_changes})
    UNION ALL
    SELECT 'merchants_to_investigate', count(*), sum(total_attempts)
    FROM (${merchants_to_investigate})
    UNION ALL
    SELECT 'financial_reconciliation', count(*), NULL
    FROM (${financial_reconciliation})
) reports(report_name, row_count, attempts)
