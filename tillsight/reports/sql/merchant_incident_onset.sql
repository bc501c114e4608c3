WITH payments AS (${reported_payments}), splits AS (
    SELECT
        merchant_id, onset_date,
        (count(*) FILTER (late) * sum(approved_flag) - sum(approved_flag) FILTER (late) * count(*))
            / count(*) AS approval_shortfall,
        count(*) FILTER (NOT late) AS attempts_before,
        count(*) FILTER (late) AS attempts_after,
        avg(approved_flag) FILTER (NOT late) AS approval_rate_before,
        avg(approved_flag) FILTER (late) AS approval_rate_after,
        avg(failed) FILTER (NOT late) AS authentication_failure_rate_before,
        avg(failed) FILTER (late) AS authentication_failure_rate_after,
        approval_rate_before - approval_rate_after
            >= 4 * sqrt(var_pop(approved_flag) * (1 / attempts_before + 1 / attempts_after))
            AS is_incident
    FROM (
        SELECT
            *,
            transaction_date >= onset_date AS late,
            (authentication_result = 'Failed')::INT AS failed
        FROM payments
        JOIN (SELECT DISTINCT merchant_id, transaction_date AS onset_date FROM payments)
            USING (merchant_id)
    )
    GROUP BY merchant_id, onset_date
)
FROM splits
WHERE attempts_before >= 30 AND attempts_after >= 10 AND approval_shortfall > 0
QUALIFY row_number() OVER (
    PARTITION BY merchant_id ORDER BY approval_shortfall DESC, onset_date
) = 1
