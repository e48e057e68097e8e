-- uses: oda_climate_type_3levs, all_earmarked_aid
SELECT label, row_order, year, value / nullif(earmarked_mnok, 0) AS value
FROM oda_climate_type_3levs LEFT JOIN all_earmarked_aid USING (year)
WHERE row_order < 4
