CREATE OR REPLACE TEMP VIEW payment_enriched AS
SELECT
    p.*,
    to_date(transaction_timestamp) AS transaction_date,
    date_format(to_date(transaction_timestamp), 'yyyy-MM') AS transaction_month,
    merchant_name, industry, merchant_country, merchant_size,
    risk_category AS merchant_risk_category,
    platform_type, reserve_rate, expected_monthly_volume,
    c.* EXCEPT (customer_id, usual_device_id),
    d.* EXCEPT (payment_id),
    int(lower(rtrim(authorisation_status)) = 'approved') AS approved_flag,
    int(lower(rtrim(authorisation_status)) = 'declined') AS declined_flag,
    int(dispute_id IS NOT NULL) AS has_dispute,
    if(approved_flag = 1, amount, 0) AS approved_amount,
    if(approved_flag = 1, processing_fee, 0) AS gross_processing_revenue,
    if(confirmed_fraud = 1, coalesce(net_dispute_loss, amount), 0) AS modelled_fraud_loss,
    if(confirmed_fraud = 0, zeroifnull(net_dispute_loss), 0) AS modelled_nonfraud_dispute_loss
FROM fact_payments p
JOIN dim_customers c ON c.customer_id = p.customer_id
JOIN dim_merchants m ON m.merchant_id = p.merchant_id
LEFT JOIN fact_disputes d ON d.payment_id = p.payment_id;

CREATE OR REPLACE TEMP VIEW merchant_months AS
SELECT
    merchant_id, merchant_name, industry, merchant_country, merchant_size, merchant_risk_category,
    currency, transaction_month,
    count(*) AS attempts,
    sum(approved_flag) AS approved,
    sum(declined_flag) AS declined,
    count_if(confirmed_fraud = 1) AS frauds,
    sum(has_dispute) AS disputes,
    sum(approved_amount) AS volume,
    sum(if(month(transaction_date) <= 6, approved_amount, 0)) AS early_volume,
    sum(gross_processing_revenue) AS revenue,
    sum(modelled_fraud_loss) AS fraud_loss,
    sum(modelled_nonfraud_dispute_loss) AS other_loss
FROM payment_enriched
GROUP BY ALL;

CREATE OR REPLACE TEMP VIEW monthly_performance AS
SELECT
    transaction_month, currency,
    sum(attempts) AS total_attempts,
    sum(approved) AS approved_payments,
    sum(declined) AS declined_payments,
    round(try_divide(100BD * approved_payments, total_attempts), 2)::DOUBLE AS approval_rate_pct,
    sum(volume)::DECIMAL(25, 2) AS approved_volume,
    sum(frauds) AS fraud_payments,
    round(try_divide(100BD * fraud_payments, approved_payments), 2)::DOUBLE AS fraud_rate_pct,
    sum(disputes) AS disputed_payments,
    round(try_divide(100BD * disputed_payments, approved_payments), 2)::DOUBLE AS dispute_rate_pct,
    sum(revenue)::DECIMAL(25, 2) AS gross_processing_revenue,
    sum(fraud_loss)::DECIMAL(25, 2) AS fraud_losses,
    sum(other_loss)::DECIMAL(25, 2) AS nonfraud_dispute_losses,
    sum(fraud_loss + other_loss)::DECIMAL(25, 2) AS total_losses,
    (gross_processing_revenue - total_losses)::DECIMAL(25, 2) AS net_revenue
FROM merchant_months
GROUP BY transaction_month, currency;

CREATE OR REPLACE TEMP VIEW merchant_performance AS
SELECT
    merchant_id, merchant_name, industry, merchant_country, merchant_size, merchant_risk_category,
    currency,
    sum(attempts) AS total_attempts,
    sum(approved) AS approved_payments,
    sum(declined) AS declined_payments,
    round(try_divide(100BD * approved_payments, total_attempts), 2)::DOUBLE AS approval_rate_pct,
    sum(volume)::DECIMAL(25, 2) AS approved_volume,
    sum(frauds) AS fraud_payments,
    round(try_divide(100BD * fraud_payments, approved_payments), 2)::DOUBLE AS fraud_rate_pct,
    sum(disputes) AS disputed_payments,
    round(try_divide(100BD * disputed_payments, approved_payments), 2)::DOUBLE AS dispute_rate_pct,
    sum(revenue)::DECIMAL(25, 2) AS gross_processing_revenue,
    sum(fraud_loss + other_loss)::DECIMAL(25, 2) AS total_losses,
    (gross_processing_revenue - total_losses)::DECIMAL(25, 2) AS net_revenue,
    sum(early_volume)::DECIMAL(25, 2) AS first_half_volume,
    (approved_volume - first_half_volume)::DECIMAL(25, 2) AS second_half_volume,
    -- Whole thousandths of a percent, so that the rounding is exact.
    round(
        100000 * (second_half_volume - first_half_volume) DIV nullifzero(first_half_volume), -1
    ) / 1000 AS volume_growth_pct
FROM merchant_months
GROUP BY 1, 2, 3, 4, 5, 6, 7;
