WITH months AS (
    SELECT
        transaction_month, currency,
        count(*) AS total_attempts,
        count(*) FILTER (flagged) AS flagged_payments,
        count(*) FILTER (approved AND fraud AND flagged) AS true_positives,
        count(*) FILTER (approved AND fraud AND NOT flagged) AS missed_frauds,
        count(*) FILTER (approved AND NOT fraud AND flagged) AS false_positives,
        sum(if(approved AND flagged, fraud_loss, 0))::DECIMAL(25, 2) AS flagged_fraud_losses,
        sum(if(NOT fraud AND flagged, revenue, 0))::DECIMAL(25, 2) AS false_positive_revenue,
        avg(flagged::INT) FILTER (approved AND fraud) AS fraud_recall,
        avg(flagged::INT) FILTER (approved AND NOT fraud) AS false_positive_rate,
        avg(approved_flag) - avg(approved_flag) FILTER (NOT flagged) AS approval_impact
    FROM (SELECT *, decision IN ('Review', 'Block') AS flagged FROM (${reported_payments}))
    GROUP BY transaction_month, currency
)
SELECT own.*, own.false_positive_rate - eve.false_positive_rate AS false_positive_drift
FROM months own
LEFT JOIN months eve ON eve.currency = own.currency
    AND strptime(eve.transaction_month, '%Y-%m') + INTERVAL 1 MONTH
        = strptime(own.transaction_month, '%Y-%m')
