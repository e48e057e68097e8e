-- uses: report_total_series
SELECT label, row_order,
    max(value) FILTER (year = 2015) AS y2015,
    max(value) FILTER (year = 2016) AS y2016,
    max(value) FILTER (year = 2017) AS y2017,
    max(value) FILTER (year = 2018) AS y2018,
    max(value) FILTER (year = 2019) AS y2019,
    max(value) FILTER (year = 2020) AS y2020,
    max(value) FILTER (year = 2021) AS y2021,
    max(value) FILTER (year = 2022) AS y2022,
    max(value) FILTER (year = 2023) AS y2023,
    max(value) FILTER (year = 2024) AS y2024,
    max(value) FILTER (year = 2025) AS y2025
FROM (VALUES ('earmarked', 1), ('multilateral', 2), ('total', 3)) labels(label, row_order)
LEFT JOIN (
    SELECT year, unnest([1, 2, 3]) AS row_order,
        unnest([earmarked_mnok, multilateral_mnok, total_mnok]) AS value
    FROM report_total_series
) USING (row_order)
GROUP BY label, row_order
