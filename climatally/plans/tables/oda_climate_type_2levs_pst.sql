-- uses: oda_climate_type_2levs, all_earmarked_aid
SELECT label, row_order, year, value / nullif(earmarked_mnok, 0) AS value
FROM oda_climate_type_2levs LEFT JOIN all_earmarked_aid USING (year)
