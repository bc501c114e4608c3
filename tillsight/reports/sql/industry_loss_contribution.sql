SELECT
    *,
    total_losses::DOUBLE / nullif(gross_processing_revenue, 0) AS loss_to_revenue,
    (sum(total_losses) OVER book)::DOUBLE / nullif(sum(gross_processing_revenue) OVER book, 0)
        AS currency_loss_to_revenue,
    greatest(-net_revenue, 0)::DOUBLE / nullif(sum(greatest(-net_revenue, 0)) OVER book, 0)
        AS shortfall_share
FROM (
    SELECT
        currency, industry,
        sum(revenue)::DECIMAL(25, 2) AS gross_processing_revenue,
        sum(loss)::DECIMAL(25, 2) AS total_losses,
        sum(revenue - loss)::DECIMAL(25, 2) AS net_revenue
    FROM (${reported_payments})
    GROUP BY ALL
)
WINDOW book AS (PARTITION BY currency)
