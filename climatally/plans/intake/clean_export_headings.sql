-- uses: export_line_fields
WITH RECURSIVE cleaned AS (
    SELECT line_id, file_name,
        list_transform(fields, lambda heading: (heading)
            .replace('''', '').replace('"', '')
            .replace('%', '_percent_').replace('#', '_number_')
            .replace('ø', 'o').replace('Ø', 'O').replace('æ', 'ae').replace('Æ', 'AE')
            .strip_accents()
            .regexp_replace('(\p{Ll})(\p{Lu})', '\1_\2', 'g')
            .lower()
            .regexp_replace('[^a-z0-9]+', '_', 'g')
            .trim('_')
            .regexp_replace('^([0-9]|$)', 'x\1')
        ) AS names
    FROM export_line_fields
    WHERE line_no = 1 AND fields IS NOT NULL
    UNION ALL
    SELECT line_id, file_name,
        list_transform(names, lambda name, place: concat_ws('_', name,
            nullif(len(list_filter(names[1:place], lambda other: other = name)), 1)
        ))
    FROM cleaned
    WHERE list_unique(names) < len(names)
)
SELECT line_id, file_name, generate_subscripts(names, 1)::INTEGER AS field_no,
    unnest(names) AS clean_name
FROM cleaned
WHERE list_unique(names) = len(names)
