-- uses: aid_rows, core_rows, finance_rows, fund_finance_rows, fund_capitalisation_share
WITH capital AS (
    SELECT year, entry_id, net * share_2yr AS amount
    FROM aid_rows r JOIN fund_capitalisation_share USING (year)
    WHERE agreement_partner = 'Fund' AND EXISTS (
        SELECT 1 FROM capital_agreements l
        WHERE l.agreement_number IS NOT DISTINCT FROM r.agreement_number
    )
),
imputed AS (
    SELECT p.year, entry_id, disbursed_nok * share / 1e6 AS amount
    FROM core_rows p JOIN imputed_shares s
        ON s.agreement_partner IS NOT DISTINCT FROM p.agreement_partner AND s.year = p.year
    WHERE amount IS NOT NULL
),
marked (table_name, label, year, entry_id, amount) AS (
    SELECT 'oda_climate', 'Earmarked climate aid (ex. Fund)', year, entry_id, net * climate_weight
    FROM aid_rows
    UNION ALL
    SELECT 'oda_climate_type_2levs', unnest(['Adaptation', 'Mitigation']), year, entry_id,
        net * unnest([adaptation_weight, mitigation_weight])
    FROM aid_rows
    UNION ALL
    SELECT 'oda_climate_type_3levs', climate_aid_type, year, entry_id, net * climate_weight
    FROM aid_rows WHERE climate_aid_type <> 'None'
    UNION ALL
    SELECT 'climate_finance', 'Earmarked climate finance (ex. Fund)', year, entry_id,
        gross * climate_weight
    FROM finance_rows WHERE type_of_flow = 'ODA'
    UNION ALL
    SELECT 'climate_finance', 'Fund investments (climate share)', year, entry_id,
        gross * climate_weight
    FROM fund_finance_rows
    UNION ALL
    SELECT 'climate_finance_type_2levs', unnest(['Adaptation', 'Mitigation']), year, entry_id,
        gross * unnest([adaptation_weight, mitigation_weight])
    FROM finance_rows
    UNION ALL
    SELECT 'climate_finance_type_3levs', climate_aid_type, year, entry_id, gross * climate_weight
    FROM finance_rows WHERE climate_aid_type <> 'None'
),
routed AS (
    SELECT *, 'marker' AS route FROM marked
    UNION ALL
    SELECT unnest(['oda_climate', 'oda_climate_type_2levs', 'oda_climate_type_3levs']),
        unnest(['Fund capitalisation (climate share)', 'Mitigation', 'Mitigation']), *, 'capital'
    FROM capital
    UNION ALL
    SELECT unnest(['oda_climate', 'climate_finance']), 'Imputed multilateral climate share', *,
        'imputed'
    FROM imputed
)
SELECT table_name, label, year, entry_id, route, count(*) AS copies,
    sum(amount) AS contribution_mnok
FROM routed
WHERE amount IS DISTINCT FROM 0
GROUP BY ALL
