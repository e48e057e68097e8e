-- uses: aid_rows, aid_and_fund_rows
SELECT view_name, year, type_of_assistance, count(*) AS row_count,
    CASE WHEN count(net) = count(*) THEN sum(net) END AS net_mnok
FROM (
    SELECT 'oda' AS view_name, * FROM aid_rows
    UNION ALL SELECT 'oda_oof', * FROM aid_and_fund_rows
)
GROUP BY ALL
