-- uses: report_total_series, report_finance_series, report_share_of_all_aid
-- uses: report_type_amounts, report_type_pct_of_climate, report_type_pct_of_earmarked
SELECT series, unnest(['earmarked', 'multilateral', 'total']) AS label, year,
    unnest([earmarked_mnok, multilateral_mnok, total_mnok]) AS value
FROM (
    SELECT 'climate_aid' AS series, * FROM report_total_series
    UNION ALL SELECT 'climate_finance', * FROM report_finance_series
)
UNION ALL SELECT 'share_of_all_aid', 'total', year, aid_pct FROM report_share_of_all_aid
UNION ALL SELECT 'type_amounts', * FROM report_type_amounts
UNION ALL SELECT 'type_pct_of_climate', * FROM report_type_pct_of_climate
UNION ALL SELECT 'type_pct_of_earmarked', * FROM report_type_pct_of_earmarked
