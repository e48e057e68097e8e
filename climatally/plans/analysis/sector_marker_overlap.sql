-- uses: aid_rows
SELECT sector, year, count(*) AS row_count,
    count(*) FILTER (climate_aid_type = 'Cross-cutting') AS both_count,
    CASE WHEN count(net) = count(*) THEN sum(net * adaptation_weight) END AS adaptation_mnok,
    CASE WHEN count(net) = count(*) THEN sum(net * mitigation_weight) END AS mitigation_mnok,
    CASE WHEN count(net) = count(*) THEN sum(net * climate_weight) END AS climate_mnok,
    CASE WHEN count(net) = count(*) THEN sum(net * least(adaptation_weight, mitigation_weight)) END
        AS overlap_mnok
FROM aid_rows
WHERE climate_weight > 0
GROUP BY ALL
