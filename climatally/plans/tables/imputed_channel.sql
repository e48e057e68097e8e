-- uses: imputed_multilateral_detail
SELECT 'Imputed multilateral climate share' AS label, 3 AS row_order, year,
    sum(climate_aid_mnok) AS value
FROM imputed_multilateral_detail
WHERE climate_aid_mnok IS NOT NULL AND year >= 2014
GROUP BY year
