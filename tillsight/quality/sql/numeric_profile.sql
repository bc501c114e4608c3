WITH names(column_name) AS (
    VALUES ('amount'), ('processing_fee'), ('risk_score'), ('velocity_1h'), ('lifetime_value')
), readings AS (
    UNPIVOT (
        SELECT COLUMNS(['amount', 'processing_fee', 'risk_score', 'velocity_1h'])::DOUBLE
        FROM raw_payments
        UNION ALL BY NAME
        SELECT lifetime_value::DOUBLE AS lifetime_value FROM dim_customers
    ) ON COLUMNS(*) INTO NAME column_name VALUE reading
)
SELECT
    column_name,
    count(reading) AS value_count,
    avg(reading) AS mean_value,
    stddev_samp(reading) AS std_value,
    min(reading) AS min_value,
    quantile_cont(reading, 0.25) AS p25,
    quantile_cont(reading, 0.5) AS p50,
    quantile_cont(reading, 0.75) AS p75,
    max(reading) AS max_value
FROM names LEFT JOIN readings USING (column_name)
GROUP BY column_name
