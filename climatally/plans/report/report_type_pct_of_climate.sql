-- uses: report_type_amounts, report_total_series
SELECT label, year,
    round_even((value / nullif(earmarked_mnok, 0) * 100)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE
        AS value
FROM report_type_amounts LEFT JOIN report_total_series USING (year)
