SELECT
    fields[1] AS dispute_id,
    fields[2] AS payment_id,
    try_cast(fields[3] AS DATE) AS dispute_date,
    fields[4] AS dispute_reason,
    try_cast(fields[5] AS DECIMAL(15, 2)) AS disputed_amount,
    try_cast(fields[6] AS DECIMAL(15, 2)) AS dispute_fee,
    fields[7] AS dispute_status,
    try_cast(fields[8] AS DATE) AS resolution_date,
    try_cast(fields[9] AS DECIMAL(15, 2)) AS recovered_amount,
    try_cast(fields[10] AS DECIMAL(15, 2)) AS net_dispute_loss
FROM (${judged_lines})
WHERE entity = 'disputes' AND reason IS NULL
