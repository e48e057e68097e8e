-- uses: aid_rows, fund_capitalisation_share
WITH terms AS (
    SELECT 'Adaptation' AS label, 1 AS row_order, year, net * adaptation_weight AS term
    FROM aid_rows
    UNION ALL SELECT 'Mitigation', 2, year, net * mitigation_weight FROM aid_rows
    UNION ALL SELECT 'Mitigation', 2, year, climate_capital_mnok FROM fund_capitalisation_share
),
cells AS (
    SELECT label, row_order, year, CASE WHEN count(term) = count(*) THEN sum(term) END AS value
    FROM terms GROUP BY ALL
),
grid AS (
    SELECT label, row_order, unnest((SELECT list(DISTINCT year) FROM cells)) AS year
    FROM (SELECT DISTINCT label, row_order FROM cells)
)
SELECT label, row_order, year, value FROM grid LEFT JOIN cells USING (label, row_order, year)
