-- uses: report_total_series
SELECT 'earmarked' AS label, year, earmarked_mnok AS value FROM report_total_series
UNION ALL SELECT 'multilateral', year, multilateral_mnok FROM report_total_series
