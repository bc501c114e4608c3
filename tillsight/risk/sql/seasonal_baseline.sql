WITH days AS (
    SELECT
        industry,
        unnest(range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY))::DATE AS calendar_date
    FROM industry_limits
), traffic AS (
    SELECT industry, transaction_timestamp::DATE AS calendar_date, count(*) AS seen
    FROM fact_payments JOIN dim_merchants USING (merchant_id)
    GROUP BY ALL
), weighted AS (
    SELECT
        industry,
        calendar_date,
        coalesce(seen, 0) AS attempts,
        month(calendar_date) AS m,
        [82, 85, 90, 95, 100, 105, 110, 108, 100, 108, 135, 145][m]::BIGINT
        * CASE
            WHEN industry = 'Travel' AND m IN (6, 7, 8) THEN 160
            WHEN industry IN ('Gaming', 'Digital Products') AND m IN (11, 12) THEN 135
            WHEN industry = 'Ticketing' AND m IN (5, 6, 7, 8) THEN 135
            ELSE 100
        END
        * CASE
            WHEN isodow(calendar_date) < 6 THEN 100
            WHEN industry = 'Food Delivery' THEN 130
            WHEN industry = 'Gaming' THEN 115
            ELSE 100
        END
        * if(calendar_date = DATE '2025-11-28', 4, 1) AS millionths
    FROM days LEFT JOIN traffic USING (industry, calendar_date)
), progress AS (
    SELECT
        *,
        sum(millionths) OVER so_far AS planned,
        sum(millionths) OVER whole_year AS year_planned,
        sum(attempts) OVER so_far AS arrived,
        sum(attempts) OVER whole_year AS year_arrived
    FROM weighted
    WINDOW whole_year AS (PARTITION BY industry),
        so_far AS (PARTITION BY industry ORDER BY calendar_date)
)
SELECT
    industry,
    calendar_date,
    millionths / 1000000 AS day_weight,
    planned / 1000000 AS cumulative_weight,
    attempts,
    year_arrived * millionths / year_planned AS expected_attempts,
    (
        SELECT min(due.calendar_date) FROM progress due
        WHERE due.industry = today.industry
            AND today.year_arrived > 0
            AND due.planned * today.year_arrived >= today.arrived * today.year_planned
    ) AS pace_date
FROM progress today
