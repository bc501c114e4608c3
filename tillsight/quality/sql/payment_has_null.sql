(
    payment_id || transaction_timestamp || merchant_id || customer_id || amount || currency
    || processing_fee || payment_method || card_type || card_network || issuer_country
    || billing_country || ip_country || device_type || device_id || is_new_device
    || is_new_customer || is_cross_border || country_mismatch_flag || velocity_1h
    || authentication_used || authentication_result || risk_score || decision
    || authorisation_status || decline_reason || confirmed_fraud || refund_status
) IS NULL
