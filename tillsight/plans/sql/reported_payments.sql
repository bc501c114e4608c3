SELECT
    *,
    approved_flag = 1 AS approved,
    declined_flag = 1 AS declined,
    confirmed_fraud = 1 AS fraud,
    has_dispute = 1 AS disputed,
    gross_processing_revenue AS revenue,
    modelled_fraud_loss AS fraud_loss,
    modelled_fraud_loss + modelled_nonfraud_dispute_loss AS loss
FROM (${payment_enriched})
