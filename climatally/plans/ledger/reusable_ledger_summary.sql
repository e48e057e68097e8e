-- uses: weighted_rows
SELECT year, type_of_flow, type_of_agreement, type_of_assistance, extending_agency,
    climate_aid_type,
    count(*) AS row_count,
    count(*) - count(net) AS missing_net,
    count(*) - count(gross) AS missing_gross,
    coalesce(sum(net), 0) AS net_mnok,
    coalesce(sum(gross), 0) AS gross_mnok,
    coalesce(sum(net * climate_weight), 0) AS climate_net_mnok,
    coalesce(sum(gross * climate_weight), 0) AS climate_gross_mnok
FROM weighted_rows
GROUP BY ALL
