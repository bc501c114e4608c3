WITH frauds AS (SELECT * FROM (${reported_payments}) WHERE fraud), peaks AS (
    SELECT currency, transaction_month, sum(fraud_loss) AS peak
    FROM frauds
    GROUP BY currency, transaction_month
    QUALIFY row_number() OVER (PARTITION BY currency ORDER BY peak DESC, transaction_month) = 1
), readings AS (
    UNPIVOT (SELECT * FROM frauds JOIN peaks USING (currency, transaction_month))
    ON merchant_id, merchant_country, device_type, payment_method
    INTO NAME dimension_name VALUE dimension_value
)
SELECT
    currency, transaction_month, dimension_name, dimension_value,
    count(*) AS fraud_payments,
    sum(fraud_loss)::DECIMAL(25, 2) AS fraud_losses,
    fraud_losses::DOUBLE / nullif(peak, 0) AS loss_share
FROM readings
GROUP BY currency, transaction_month, dimension_name, dimension_value, peak
