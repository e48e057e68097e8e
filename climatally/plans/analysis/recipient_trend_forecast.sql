-- uses: climate_aid_by_country
SELECT recipient_country, count(*) AS point_count,
    regr_slope(climate_mnok, year) AS slope_mnok,
    max(year) + 1 AS forecast_year,
    regr_intercept(climate_mnok, year) + slope_mnok * forecast_year AS forecast_mnok
FROM climate_aid_by_country
WHERE climate_mnok IS NOT NULL
GROUP BY recipient_country
HAVING count(*) >= 3
