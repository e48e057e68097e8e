SELECT s.agreement_partner, s.year, s.share, p.disbursed_nok, p.amounts_extended_nok,
    p.disbursed_nok * s.share / 1e6 AS climate_aid_mnok,
    p.amounts_extended_nok * s.share / 1e6 AS climate_finance_mnok
FROM imputed_shares s
LEFT JOIN (
    SELECT *,
        CASE WHEN amounts_extended_1000_nok < 0 THEN 0 ELSE amounts_extended_1000_nok * 1000 END
            AS amounts_extended_nok
    FROM aid_ledger
    WHERE type_of_flow = 'ODA' AND type_of_agreement <> 'Rammeavtale'
        AND type_of_assistance = 'Core contributions to multilat'
) p ON p.agreement_partner IS NOT DISTINCT FROM s.agreement_partner
    AND p.year IS NOT DISTINCT FROM s.year
