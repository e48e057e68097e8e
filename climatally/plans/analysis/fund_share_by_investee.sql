-- uses: investment_rows
WITH invested AS (
    SELECT agreement_partner, year,
        CASE WHEN count(gross) = count(*) THEN sum(gross) END AS total_mnok,
        CASE WHEN count(gross) = count(*) THEN sum(gross * mitigation_weight) END AS mitigation_mnok
    FROM investment_rows
    WHERE portfolio = 'ordinary'
    GROUP BY ALL
)
SELECT *, lag(year) OVER years AS previous_year,
    CASE WHEN row_number() OVER years = 1 THEN 0 ELSE
        (mitigation_mnok + lag(mitigation_mnok) OVER years)
        / nullif(total_mnok + lag(total_mnok) OVER years, 0)
    END AS share_2yr
FROM invested
WINDOW years AS (PARTITION BY agreement_partner ORDER BY year)
