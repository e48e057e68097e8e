-- uses: finance_rows
WITH cells AS (
    SELECT recipient_country, year, climate_aid_type AS label,
        list_position(['Adaptation', 'Mitigation', 'Cross-cutting'], label) AS row_order,
        CASE WHEN count(gross) = count(*) THEN sum(gross * climate_weight) END AS finance_mnok
    FROM finance_rows
    WHERE climate_aid_type <> 'None'
    GROUP BY recipient_country, year, climate_aid_type
)
SELECT * FROM cells
UNION ALL
SELECT recipient_country, year, 'Total', 4, coalesce(sum(finance_mnok), 0)
FROM cells GROUP BY recipient_country, year
