WITH checks(entity, key_column, place) AS (
    VALUES ('merchants', 'merchant_id', 1), ('customers', 'customer_id', 1),
        ('payments', 'payment_id', 1), ('disputes', 'dispute_id', 1), ('disputes', 'payment_id', 2)
), ids AS (
    SELECT
        entity, key_column, line_id,
        nullif(replace(string_split(line_text, ',')[place], '"', ''), '') AS id,
        count(*) OVER (PARTITION BY entity, key_column, id) AS uses
    FROM checks LEFT JOIN (SELECT * FROM csv_lines WHERE line_number <> 1) USING (entity)
)
SELECT
    entity,
    key_column,
    count(line_id) AS line_count,
    count(line_id) - count(id) AS missing_keys,
    count(DISTINCT id) AS distinct_keys,
    count(DISTINCT id) FILTER (uses > 1) AS repeated_keys,
    count(id) - distinct_keys AS surplus_lines,
    surplus_lines = 0 AS is_unique
FROM ids
GROUP BY entity, key_column
