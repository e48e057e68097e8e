-- uses: weighted_rows
SELECT year,
    CASE
        WHEN year IS NULL THEN 'no_year'
        WHEN year < 2014 THEN 'before_2014'
        WHEN (type_of_flow = 'ODA' OR (type_of_flow = 'OOF' AND extending_agency = 'Fund'))
            IS NOT TRUE THEN 'other_flow'
        WHEN type_of_agreement IS NULL THEN 'no_agreement_type'
        WHEN type_of_agreement = 'Rammeavtale' THEN 'framework'
        WHEN agreement_number IS NULL THEN 'no_agreement_number'
        WHEN agreement_number = 'CAP-22/00000099' THEN 'climate_fund_capital'
        WHEN climate_weight = 0 THEN 'unmarked'
        ELSE 'counted'
    END AS outcome,
    count(*) AS row_count, coalesce(sum(gross), 0) AS gross_mnok
FROM weighted_rows
GROUP BY ALL
