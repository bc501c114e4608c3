WITH months AS (
    SELECT
        merchant_id, currency, transaction_month,
        12 * year(transaction_date) + month(transaction_date) AS month_index,
        count(*) AS attempts,
        count(*) FILTER (approved) AS approvals,
        sum(fraud_loss) AS fraud_losses,
        sum(revenue - loss) AS net
    FROM (${reported_payments})
    GROUP BY ALL
)
SELECT
    this.merchant_id, this.currency, this.transaction_month,
    this.attempts AS total_attempts,
    earlier.attempts AS previous_attempts,
    round(
        10000 * (this.approvals * earlier.attempts - earlier.approvals * this.attempts)::HUGEINT
        / (this.attempts * earlier.attempts)
    ) / 100 AS approval_change_points,
    (this.fraud_losses - earlier.fraud_losses)::DECIMAL(25, 2) AS fraud_loss_change,
    (this.net - earlier.net)::DECIMAL(25, 2) AS net_revenue_change,
    (total_attempts >= 20 AND previous_attempts >= 20 AND approval_change_points <= -10)
        OR fraud_loss_change >= 500 OR net_revenue_change <= -500 AS is_alert
FROM months this
JOIN months earlier
    ON this.merchant_id = earlier.merchant_id
    AND this.currency = earlier.currency
    AND this.month_index = earlier.month_index + 1
