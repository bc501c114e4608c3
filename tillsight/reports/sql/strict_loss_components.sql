SELECT
    currency,
    sum(if(lower(rtrim(authorisation_status, ' ')) = 'approved', processing_fee, 0))::DECIMAL(25, 2)
        AS gross_processing_revenue,
    sum(if(confirmed_fraud = 1, amount, 0))::DECIMAL(25, 2) AS fraud_loss,
    sum(
        if(lower(rtrim(dispute_status, ' ')) = 'lost' AND confirmed_fraud = 0, disputed_amount, 0)
    )::DECIMAL(25, 2) AS nonfraud_dispute_loss,
    sum(coalesce(dispute_fee, 0))::DECIMAL(25, 2) AS dispute_fee_loss,
    (fraud_loss + nonfraud_dispute_loss + dispute_fee_loss)::DECIMAL(25, 2) AS total_losses,
    (gross_processing_revenue - total_losses)::DECIMAL(25, 2) AS net_revenue
FROM fact_payments LEFT JOIN fact_disputes USING (payment_id)
GROUP BY currency
