-- uses: aid_rows, fund_capitalisation_share
WITH terms AS (
    SELECT climate_aid_type AS label, year, net * climate_weight AS term
    FROM aid_rows WHERE climate_aid_type <> 'None'
    UNION ALL SELECT 'Mitigation', year, climate_capital_mnok FROM fund_capitalisation_share
),
cells AS (
    SELECT label, list_position(['Adaptation', 'Mitigation', 'Cross-cutting'], label) AS row_order,
        year, CASE WHEN count(term) = count(*) THEN sum(term) END AS value
    FROM terms GROUP BY label, year
),
grid AS (
    SELECT label, row_order, unnest((SELECT list(DISTINCT year) FROM cells)) AS year
    FROM (SELECT DISTINCT label, row_order FROM cells)
)
SELECT label, row_order, year, value FROM grid LEFT JOIN cells USING (label, row_order, year)
UNION ALL
SELECT 'Total earmarked climate aid', 4, year, coalesce(sum(value), 0) FROM cells GROUP BY year
