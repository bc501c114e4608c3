SELECT
    payment_id,
    decision,
    CASE WHEN risk_score >= 80 THEN 'Block' WHEN risk_score >= 60 THEN 'Review' ELSE 'Approve' END
        AS expected_decision,
    decline_reason,
    CASE
        WHEN authorisation_status <> 'Declined' THEN 'Not Applicable'
        WHEN decision = 'Block' THEN 'Risk Block'
        WHEN authentication_result = 'Failed' THEN 'Authentication Failed'
        WHEN velocity_1h >= 3 THEN 'Velocity Limit'
        ELSE 'Issuer Decline'
    END AS expected_reason,
    decision <> expected_decision AS wrong_decision,
    expected_reason <> if(
        decline_reason IN ('Insufficient Funds', 'Invalid Details'),
        'Issuer Decline',
        decline_reason
    ) AS wrong_reason,
    risk_score >= 30 AND payment_method <> 'Bank Transfer' AND authentication_used <> 1
        AS authentication_skipped
FROM fact_payments
WHERE wrong_decision OR wrong_reason OR authentication_skipped
