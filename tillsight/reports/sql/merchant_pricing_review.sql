SELECT
    merchant_id, currency, industry, approved_payments, approved_volume, total_losses,
    total_losses > 0.20 * approved_payments + 0.014 * approved_volume AS underpriced,
    if(approved_volume > 0, uncovered::DOUBLE / approved_volume, NULL) AS break_even_fee_rate,
    count(*) OVER peers AS peer_merchants,
    if(
        sum(approved_volume) OVER peers > 0,
        (sum(uncovered) OVER peers)::DOUBLE / sum(approved_volume) OVER peers,
        NULL
    ) AS peer_break_even_fee_rate
FROM (
    SELECT *, total_losses - 0.20 * approved_payments AS uncovered FROM (${merchant_performance})
)
WINDOW peers AS (
    PARTITION BY industry, currency
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
