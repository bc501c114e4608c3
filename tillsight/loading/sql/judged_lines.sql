-- A field's kind is its declared length, or else the name of its type.
WITH layouts(entity, kinds) AS (
    VALUES
        ('merchants', '10 100 50 2 date 20 20 30 rate money'),
        ('customers', '10 2 date 20 int int int 20 money'),
        (
            'payments',
            '12 time 10 10 money 3 money 30 20 20 2 2 2 20 20 '
            || 'int int int int int int 30 int 20 20 50 int 30'
        ),
        ('disputes', '10 12 date 50 money money 20 optional_date money money')
), lines AS (
    SELECT * REPLACE (string_split(kinds, ' ') AS kinds)
    FROM (${split_lines}) JOIN layouts USING (entity)
    WHERE line_number <> 1
), faults AS (
    SELECT
        line_id,
        bool_or(field = '' AND kind <> 'optional_date') AS has_gap,
        bool_or(length(field) > try_cast(kind AS INT)) AS is_long,
        bool_or(field <> '' AND NOT CASE
            WHEN kind = 'int' THEN
                regexp_full_match(field, '-?\d+') AND try_cast(field AS INT) IS NOT NULL
            WHEN kind = 'money' THEN regexp_full_match(field, '-?0*\d{1,13}(\.\d{1,2})?')
            WHEN kind = 'rate' THEN regexp_full_match(field, '-?0*\d{1,4}(\.\d{1,4})?')
            WHEN kind = 'time' THEN
                regexp_full_match(field, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                AND try_cast(field AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM field
            WHEN kind IN ('date', 'optional_date') THEN
                regexp_full_match(field, '\d{4}-\d\d-\d\d')
                AND try_cast(field AS DATE)::VARCHAR IS NOT DISTINCT FROM field
            ELSE true
        END) AS is_bad
    FROM (SELECT line_id, unnest(fields) AS field, unnest(kinds) AS kind FROM lines)
    GROUP BY line_id
), checked AS (
    SELECT
        lines.*,
        CASE
            WHEN len(fields) IS DISTINCT FROM len(kinds) THEN 'field_count'
            WHEN has_gap THEN 'missing_value'
            WHEN is_long THEN 'too_long'
            WHEN is_bad THEN 'bad_value'
        END AS fault
    FROM lines JOIN faults USING (line_id)
), sound AS (
    SELECT * FROM checked WHERE fault IS NULL
), payments AS (
    SELECT * FROM sound
    WHERE entity = 'payments'
        AND fields[3] IN (SELECT fields[1] FROM sound WHERE entity = 'merchants')
        AND fields[4] IN (SELECT fields[1] FROM sound WHERE entity = 'customers')
), with_parents AS (
    SELECT * FROM sound WHERE entity IN ('merchants', 'customers')
    UNION ALL
    SELECT * FROM payments
    UNION ALL
    SELECT * FROM sound WHERE entity = 'disputes' AND fields[2] IN (SELECT fields[1] FROM payments)
), firsts AS (
    SELECT * FROM with_parents
    QUALIFY line_id = min(line_id) OVER (PARTITION BY entity, fields[1])
), loaded AS (
    SELECT line_id FROM firsts
    QUALIFY entity <> 'disputes' OR line_id = min(line_id) OVER (PARTITION BY entity, fields[2])
)
SELECT
    line_id, entity, file_name, line_number, line_text, fields,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN line_id NOT IN (SELECT line_id FROM with_parents) THEN 'unknown_parent'
        WHEN line_id NOT IN (SELECT line_id FROM loaded) THEN 'duplicate_key'
    END AS reason
FROM checked
