-- uses: investment_rows, aid_rows
WITH invested AS (
    SELECT year,
        CASE WHEN count(gross) = count(*) THEN sum(gross) END AS total_mnok,
        CASE WHEN count(gross) = count(*) THEN sum(gross * mitigation_weight) END AS mitigation_mnok
    FROM investment_rows
    WHERE portfolio = 'ordinary'
    GROUP BY year
),
paid_in AS (
    SELECT year, CASE WHEN count(net) = count(*) THEN sum(net) END AS capitalisation_mnok
    FROM aid_rows r
    WHERE agreement_partner = 'Fund' AND EXISTS (
        SELECT 1 FROM capital_agreements l
        WHERE l.agreement_number IS NOT DISTINCT FROM r.agreement_number
    )
    GROUP BY year
)
SELECT year, total_mnok, mitigation_mnok,
    CASE WHEN row_number() OVER years = 1 THEN 0 ELSE
        (mitigation_mnok + lag(mitigation_mnok) OVER years)
        / nullif(total_mnok + lag(total_mnok) OVER years, 0)
    END AS share_2yr,
    capitalisation_mnok,
    share_2yr * capitalisation_mnok AS climate_capital_mnok
FROM invested LEFT JOIN paid_in USING (year)
WINDOW years AS (ORDER BY year)
