-- uses: export_line_fields, clean_export_headings
WITH headings AS (
    SELECT *, count(*) OVER (PARTITION BY line_id) AS width
    FROM clean_export_headings
    QUALIFY line_id = min(line_id) OVER (PARTITION BY file_name)
),
cells AS (
    SELECT h.file_name, field_no, clean_name, l.line_id,
        nullif(nullif(trim(fields[field_no], ' '), ''), 'NA') AS text,
        CASE WHEN regexp_full_match(
            text, if(field_separator = ';', '-?[0-9]+(,[0-9]+)?', '-?[0-9]+([.][0-9]+)?')
        ) THEN try_cast(replace(text, ',', '.') AS DOUBLE) END AS number
    FROM headings h
    LEFT JOIN export_line_fields l
        ON l.file_name = h.file_name AND l.line_no <> 1 AND len(l.fields) = h.width
),
profiles AS (
    SELECT file_name, field_no, clean_name,
        CASE count(text)
            WHEN count(*) FILTER (
                WHERE text IN ('T', 'F', 'TRUE', 'FALSE', 'True', 'False', 'true', 'false')
            ) THEN 'boolean'
            WHEN count(try_cast(text AS BIGINT)) FILTER (WHERE regexp_full_match(text, '-?[0-9]+'))
                THEN 'bigint'
            WHEN count(*) FILTER (WHERE isfinite(number)) THEN 'double'
            ELSE 'string'
        END AS guessed_type,
        count(text) AS value_count, count(line_id) - count(text) AS missing_count,
        min(number) AS lowest, max(number) AS highest
    FROM cells
    GROUP BY file_name, field_no, clean_name
)
SELECT * EXCLUDE (lowest, highest),
    if(guessed_type IN ('bigint', 'double'), lowest, NULL) AS min_value,
    if(guessed_type IN ('bigint', 'double'), highest, NULL) AS max_value
FROM profiles
