-- uses: aid_rows
SELECT recipient_country, year,
    CASE WHEN count(net) = count(*) THEN sum(net) END AS total_mnok,
    CASE WHEN count(net) = count(*) THEN sum(net * climate_weight) END AS climate_mnok,
    CASE WHEN count(net) = count(*) THEN sum(net * adaptation_weight) END AS adaptation_mnok,
    CASE WHEN count(net) = count(*) THEN sum(net * mitigation_weight) END AS mitigation_mnok,
    100 * climate_mnok / nullif(total_mnok, 0) AS climate_pct,
    100 * adaptation_mnok / nullif(climate_mnok, 0) AS adaptation_pct,
    100 * mitigation_mnok / nullif(climate_mnok, 0) AS mitigation_pct
FROM (SELECT * FROM aid_rows QUALIFY year = max(year) OVER (PARTITION BY recipient_country))
GROUP BY recipient_country, year
