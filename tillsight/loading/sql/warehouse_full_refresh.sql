SELECT
    table_name,
    count(line_id) AS line_count,
    count(line_id) - count(reason) AS row_count,
    count(reason) AS rejected_count
FROM (
    VALUES ('merchants', 'dim_merchants'), ('customers', 'dim_customers'),
        ('payments', 'fact_payments'), ('disputes', 'fact_disputes')
) targets(entity, table_name)
LEFT JOIN (${judged_lines}) USING (entity)
GROUP BY table_name
