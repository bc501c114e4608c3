SELECT
    merchant_id, currency, reserve_rate, approved_volume,
    round(approved_volume * reserve_rate, 2)::DECIMAL(25, 2) AS reserve_held,
    total_losses,
    greatest(total_losses - reserve_held, 0)::DECIMAL(25, 2) AS uncovered_losses
FROM (${merchant_performance}) JOIN dim_merchants USING (merchant_id)
