-- uses: finance_rows
SELECT year,
    CASE convention_eligible WHEN true THEN 'reported' WHEN false THEN 'left_out' ELSE 'unknown' END
        AS eligibility,
    CASE WHEN count(gross) = count(*) THEN sum(gross * climate_weight) END AS finance_mnok,
    CASE WHEN count(gross) = count(*) THEN sum(gross * adaptation_weight) END AS adaptation_mnok,
    CASE WHEN count(gross) = count(*) THEN sum(gross * mitigation_weight) END AS mitigation_mnok
FROM finance_rows LEFT JOIN recipients USING (recipient_country)
WHERE climate_weight > 0
GROUP BY ALL
