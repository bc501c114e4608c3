SELECT
    *,
    if(
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+'),
        list_transform(
            regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1),
            lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        ),
        NULL
    ) AS fields
FROM csv_lines
