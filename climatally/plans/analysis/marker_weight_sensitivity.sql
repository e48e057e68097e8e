-- uses: aid_rows, investment_rows, fund_capitalisation_share, oda_climate
WITH earmarked AS (
    SELECT secondary_pct, year,
        CASE WHEN count(net) = count(*) THEN
            sum(net * if(climate_weight = 0.4, secondary_pct / 100, climate_weight))
        END AS earmarked_mnok
    FROM (SELECT *, unnest([0, 30, 40, 50, 100]) AS secondary_pct FROM aid_rows)
    GROUP BY secondary_pct, year
),
invested AS (
    SELECT secondary_pct, year,
        CASE WHEN count(gross) = count(*) THEN sum(gross) END AS total,
        CASE WHEN count(gross) = count(*) THEN
            sum(gross * if(mitigation_weight = 0.4, secondary_pct / 100, mitigation_weight))
        END AS mitigation
    FROM (SELECT *, unnest([0, 30, 40, 50, 100]) AS secondary_pct FROM investment_rows)
    WHERE portfolio = 'ordinary'
    GROUP BY secondary_pct, year
),
capital AS (
    SELECT secondary_pct, year,
        f.capitalisation_mnok * CASE WHEN row_number() OVER years = 1 THEN 0 ELSE
            (mitigation + lag(mitigation) OVER years) / nullif(total + lag(total) OVER years, 0)
        END AS capitalisation_mnok
    FROM invested JOIN fund_capitalisation_share f USING (year)
    WINDOW years AS (PARTITION BY secondary_pct ORDER BY year)
),
grid AS (
    SELECT unnest([0, 30, 40, 50, 100]) AS secondary_pct, *
    FROM (SELECT year, max(value) FILTER (row_order = 3) AS imputed FROM oda_climate GROUP BY year)
)
SELECT secondary_pct, year, earmarked_mnok, capitalisation_mnok,
    coalesce(earmarked_mnok, 0) + coalesce(capitalisation_mnok, 0) + coalesce(imputed, 0)
        AS total_mnok
FROM grid
LEFT JOIN earmarked USING (secondary_pct, year)
LEFT JOIN capital USING (secondary_pct, year)
