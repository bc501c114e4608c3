SELECT
    *,
    row_number() OVER (ORDER BY transaction_timestamp NULLS LAST, payment_id) AS sequence_number,
    printf('P%07d', sequence_number) AS reference_id
FROM (SELECT DISTINCT payment_id, transaction_timestamp FROM unscored_attempts)
