-- uses: export_records
SELECT line_id, file_name, line_no, line_text, reason,
    if(reason = 'bad_number', bad_column, NULL) AS bad_column
FROM (
    SELECT *,
        CASE
            WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN EXISTS (
                SELECT 1 FROM ledger_export_lines h
                WHERE h.line_no = 1 AND h.file_name = r.file_name AND h.line_text = r.line_text
            ) THEN 'repeated_heading'
            ELSE fault
        END AS reason
    FROM export_records r
    WHERE fault IS NOT NULL
)
