[
    'missing_value', 'amount', 'processing_fee', 'risk_score', 'velocity_1h', 'bank_transfer_card',
    'authentication', 'approved_with_reason', 'declined_without_reason', 'fraud_not_approved'
]
