-- uses: finance_rows
SELECT year, income_group, count(DISTINCT recipient_country) AS country_count,
    CASE WHEN count(gross) = count(*) THEN sum(gross * climate_weight) END AS finance_mnok,
    CASE WHEN count(gross) = count(*) THEN sum(gross * adaptation_weight) END AS adaptation_mnok,
    adaptation_mnok / nullif(finance_mnok, 0) * 100 AS adaptation_pct,
    CASE WHEN count(finance_mnok) OVER years = count(*) OVER years THEN
        finance_mnok / nullif(sum(finance_mnok) OVER years, 0) * 100
    END AS pct_of_year
FROM finance_rows LEFT JOIN recipients USING (recipient_country)
WHERE climate_weight > 0
GROUP BY year, income_group
WINDOW years AS (PARTITION BY year)
