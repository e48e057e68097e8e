-- uses: aid_rows, fund_capitalisation_share, imputed_channel
WITH cells AS (
    SELECT 'Earmarked climate aid (ex. Fund)' AS label, 1 AS row_order, year,
        CASE WHEN count(net) = count(*) THEN sum(net * climate_weight) END AS value
    FROM aid_rows GROUP BY year
    UNION ALL
    SELECT 'Fund capitalisation (climate share)', 2, year, climate_capital_mnok
    FROM fund_capitalisation_share
    UNION ALL
    SELECT * FROM imputed_channel
),
grid AS (
    SELECT label, row_order, unnest((SELECT list(DISTINCT year) FROM cells)) AS year
    FROM (SELECT DISTINCT label, row_order FROM cells)
)
SELECT label, row_order, year, value FROM grid LEFT JOIN cells USING (label, row_order, year)
UNION ALL
SELECT 'Total climate aid', 4, year, coalesce(sum(value), 0) FROM cells GROUP BY year
