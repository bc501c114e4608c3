SELECT
    * EXCLUDE (by_factors, q),
    round(if(by_factors, sinh(4 * q[1] - 3 * q[2]), 4 * q[1] - 3 * q[2]), 6) AS band_low,
    round(if(by_factors, sinh(4 * q[2] - 3 * q[1]), 4 * q[2] - 3 * q[1]), 6) AS band_high
FROM readings
JOIN (
    SELECT
        measure, class_name,
        quantile_cont(if(by_factors, asinh(value), value), [0.25, 0.75]) AS q
    FROM readings
    GROUP BY ALL
    HAVING count(*) >= 20
) USING (measure, class_name)
WHERE value < band_low OR value > band_high
