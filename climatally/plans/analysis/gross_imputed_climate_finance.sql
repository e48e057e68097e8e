-- uses: climate_finance, imputed_multilateral_detail
WITH delivered AS (
    SELECT year, sum(value) FILTER (row_order < 3) AS direct,
        max(value) FILTER (row_order = 3) AS net
    FROM climate_finance
    GROUP BY year
),
imputed AS (
    SELECT year, sum(climate_finance_mnok) AS gross
    FROM imputed_multilateral_detail
    WHERE climate_finance_mnok IS NOT NULL AND year >= 2014
    GROUP BY year
)
SELECT year, net AS imputed_net_mnok, gross AS imputed_gross_mnok,
    coalesce(direct, 0) + coalesce(net, 0) AS delivered_total_mnok,
    coalesce(direct, 0) + coalesce(gross, 0) AS gross_total_mnok
FROM delivered FULL JOIN imputed USING (year)
