SELECT rule_name, violations, checked_rows
FROM (
    UNPIVOT (
        SELECT
            count(*) AS checked_rows,
            count(*) FILTER (d.disputed_amount <= 0) AS disputed_amount,
            count(*) FILTER (d.dispute_fee < 0) AS dispute_fee,
            count(*) FILTER (d.recovered_amount < 0) AS recovered_amount,
            count(*) FILTER (d.net_dispute_loss < 0) AS net_dispute_loss,
            count(*) FILTER (d.recovered_amount > d.disputed_amount) AS over_recovered,
            count(*) FILTER (
                d.net_dispute_loss + d.recovered_amount <> d.disputed_amount + d.dispute_fee
            ) AS loss_formula,
            count(*) FILTER (
                dispute_status IN ('Won', 'Lost')
                AND coalesce(resolution_date, dispute_date) <= dispute_date
            ) AS resolved_date,
            count(resolution_date) FILTER (dispute_status = 'Pending') AS pending_date,
            count(*) - count(*) FILTER (
                lower(authorisation_status) IN ('approved', 'authorised', 'authorized')
            ) AS payment_not_approved,
            count(*) FILTER (dispute_date <= transaction_timestamp) AS not_after_payment,
            count(*) FILTER (d.disputed_amount > amount) AS above_payment
        FROM fact_disputes d LEFT JOIN fact_payments USING (payment_id)
    ) ON COLUMNS(* EXCLUDE checked_rows) INTO NAME rule_name VALUE violations
)
