-- uses: finance_rows, fund_finance_rows, imputed_channel
WITH cells AS (
    SELECT 'Earmarked climate finance (ex. Fund)' AS label, 1 AS row_order, year,
        CASE WHEN count(gross) = count(*) THEN sum(gross * climate_weight) END AS value
    FROM finance_rows WHERE type_of_flow = 'ODA' GROUP BY year
    UNION ALL
    SELECT 'Fund investments (climate share)', 2, year,
        CASE WHEN count(gross) = count(*) THEN sum(gross * climate_weight) END
    FROM fund_finance_rows GROUP BY year
    UNION ALL
    SELECT * FROM imputed_channel
),
grid AS (
    SELECT label, row_order, unnest((SELECT list(DISTINCT year) FROM cells)) AS year
    FROM (SELECT DISTINCT label, row_order FROM cells)
)
SELECT label, row_order, year, value FROM grid LEFT JOIN cells USING (label, row_order, year)
UNION ALL
SELECT 'Total climate finance', 4, year, coalesce(sum(value), 0) FROM cells GROUP BY year
