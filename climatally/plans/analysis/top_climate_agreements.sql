-- uses: finance_rows
WITH sums AS (
    SELECT year, agreement_number, coalesce(sum(gross * climate_weight), 0) AS finance_mnok
    FROM finance_rows
    GROUP BY ALL
)
SELECT year,
    row_number() OVER (PARTITION BY year ORDER BY round(finance_mnok, 8) DESC, agreement_number)
        ::INTEGER AS place,
    agreement_number, finance_mnok,
    finance_mnok / sum(finance_mnok) OVER (PARTITION BY year) AS year_share
FROM sums
QUALIFY place <= 20 AND finance_mnok > 0
