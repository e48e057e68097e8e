-- uses: aid_rows
SELECT recipient_country, year,
    CASE WHEN count(net) = count(*) THEN sum(net * climate_weight) END AS climate_mnok
FROM aid_rows
GROUP BY ALL
