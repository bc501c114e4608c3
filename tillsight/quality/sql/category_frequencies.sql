SELECT
    column_name,
    category_value,
    count(*) AS row_count,
    count(*) / (SELECT count(*) FROM raw_payments) AS row_share,
    coalesce(list_contains(MAP {
        'currency': ['GBP', 'USD', 'EUR', 'CAD', 'AUD'],
        'payment_method': ['Card', 'Digital Wallet', 'Bank Transfer'],
        'card_type': ['Debit', 'Credit', 'Not Applicable'],
        'card_network': ['Visa', 'Mastercard', 'Amex', 'Not Applicable'],
        'device_type': ['Mobile', 'Desktop', 'Tablet'],
        'authentication_result': ['Successful', 'Failed', 'Not Attempted'],
        'decision': ['Approve', 'Review', 'Block'],
        'authorisation_status': ['Approved', 'Declined'],
        'decline_reason': [
            'Not Applicable', 'Issuer Decline', 'Insufficient Funds', 'Invalid Details',
            'Velocity Limit', 'Authentication Failed', 'Risk Block'
        ],
        'refund_status': ['Not Refunded', 'Partially Refunded', 'Fully Refunded']
    }[column_name], category_value), false) AS is_documented
FROM raw_payments UNPIVOT INCLUDE NULLS (category_value FOR column_name IN (
    currency, payment_method, card_type, card_network, device_type, authentication_result,
    decision, authorisation_status, decline_reason, refund_status
))
GROUP BY column_name, category_value
