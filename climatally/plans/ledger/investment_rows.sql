-- uses: weighted_rows
SELECT *,
    CASE WHEN year >= 2022 AND EXISTS (
        SELECT 1 FROM climate_fund_agreements l
        WHERE l.agreement_number IS NOT DISTINCT FROM r.agreement_number
    ) THEN 'climate' ELSE 'ordinary' END AS portfolio
FROM weighted_rows r
WHERE type_of_flow = 'OOF' AND extending_agency = 'Fund'
    AND type_of_assistance <> 'Administration' AND year >= 2014
