-- uses: export_records
SELECT * EXCLUDE (file_name, line_no, line_text, bad_column, fault)
FROM export_records
WHERE fault IS NULL
