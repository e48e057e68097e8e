-- uses: finance_rows
WITH cells AS (
    SELECT climate_aid_type AS label,
        list_position(['Adaptation', 'Mitigation', 'Cross-cutting'], label) AS row_order,
        year, CASE WHEN count(gross) = count(*) THEN sum(gross * climate_weight) END AS value
    FROM finance_rows WHERE climate_aid_type <> 'None' GROUP BY climate_aid_type, year
),
grid AS (
    SELECT label, row_order, unnest((SELECT list(DISTINCT year) FROM cells)) AS year
    FROM (SELECT DISTINCT label, row_order FROM cells)
)
SELECT label, row_order, year, value FROM grid LEFT JOIN cells USING (label, row_order, year)
UNION ALL
SELECT 'Total earmarked climate finance', 4, year, coalesce(sum(value), 0) FROM cells GROUP BY year
