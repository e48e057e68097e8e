-- uses: aid_rows, finance_rows
SELECT entry_id, measure, year, agreement_number, extending_agency, climate_aid_type,
    count(*) AS copies
FROM (
    SELECT 'net' AS measure, * FROM aid_rows WHERE net IS NULL
    UNION ALL SELECT 'gross', * FROM finance_rows WHERE gross IS NULL
)
GROUP BY ALL
