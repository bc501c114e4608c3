[
    if(${payment_has_null}, 'missing_value', NULL),
    if(amount > 0, NULL, 'amount'),
    if(processing_fee >= 0, NULL, 'processing_fee'),
    if(risk_score BETWEEN 0 AND 100, NULL, 'risk_score'),
    if(velocity_1h >= 1, NULL, 'velocity_1h'),
    CASE
        WHEN card_type = 'Not Applicable' AND card_network = 'Not Applicable' THEN NULL
        WHEN payment_method = 'Bank Transfer' THEN 'bank_transfer_card'
    END,
    if(
        authentication_used = if(authentication_result = 'Not Attempted', 1, 0),
        'authentication',
        NULL
    ),
    CASE
        WHEN decline_reason = 'Not Applicable'
            THEN if(authorisation_status = 'Declined', 'declined_without_reason', NULL)
        WHEN authorisation_status = 'Approved' THEN 'approved_with_reason'
    END,
    CASE
        WHEN authorisation_status = 'Approved' THEN NULL
        WHEN confirmed_fraud = 1 THEN 'fraud_not_approved'
    END
]
