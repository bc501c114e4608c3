WITH lines AS (SELECT * FROM (${split_lines}) WHERE entity = 'disputes'), headers AS (
    SELECT
        file_name,
        fields AS given,
        list_filter(
            ['dispute_created_at', 'dispute_timestamp', 'dispute_date'],
            lambda name: list_contains(fields, name)
        )[1] AS date_column
    FROM lines
    WHERE line_number = 1
), dated AS (
    SELECT
        *,
        fields[list_position(given, date_column)] AS field,
        if(length(field) = 10, field || ' 00:00:00', field) AS written
    FROM lines JOIN headers USING (file_name)
    WHERE line_number <> 1 AND date_column IS NOT NULL AND len(fields) = len(given)
)
SELECT
    line_id,
    file_name,
    nullif(fields[1], '') AS dispute_id,
    date_column,
    if(
        length(written) = 19 AND try_cast(written AS TIMESTAMP)::VARCHAR = written,
        try_cast(written AS TIMESTAMP),
        NULL
    ) AS dispute_created_at
FROM dated
