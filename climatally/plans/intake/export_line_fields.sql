-- Every export line with its unquoted fields, which are null if the quoting is broken.
WITH lines AS (
    SELECT *,
        if(line_no = 1 AND starts_with(line_text, chr(65279)), line_text[2:], line_text) AS record
    FROM ledger_export_lines
)
SELECT * EXCLUDE (record),
    list_transform(
        CASE
            WHEN field_separator = ';'
                AND regexp_full_match(record || ';', '(?:("(?:[^"]|"")*"|[^";]*);)+')
                THEN regexp_extract_all(record || ';', '("(?:[^"]|"")*"|[^";]*);', 1)
            WHEN field_separator <> ';'
                AND regexp_full_match(record || ',', '(?:("(?:[^"]|"")*"|[^",]*),)+')
                THEN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        END,
        lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
    ) AS fields
FROM lines
