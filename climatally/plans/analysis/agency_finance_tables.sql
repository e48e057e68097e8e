-- uses: finance_rows, fund_finance_rows, core_rows
WITH terms (sheet, extending_agency, label, row_order, year, term) AS (
    SELECT 6, extending_agency, 'Earmarked climate finance (ex. Fund)', 1, year,
        gross * climate_weight
    FROM finance_rows WHERE type_of_flow = 'ODA'
    UNION ALL
    SELECT 6, extending_agency, 'Fund investments (climate share)', 2, year, gross * climate_weight
    FROM fund_finance_rows
    UNION ALL
    SELECT 6, extending_agency, 'Imputed multilateral climate share', 3, p.year,
        disbursed_nok * share / 1e6
    FROM core_rows p JOIN imputed_shares s
        ON s.agreement_partner IS NOT DISTINCT FROM p.agreement_partner AND s.year = p.year
    WHERE disbursed_nok * share IS NOT NULL
    UNION ALL
    SELECT 7, extending_agency, 'Adaptation', 1, year, gross * adaptation_weight FROM finance_rows
    UNION ALL
    SELECT 7, extending_agency, 'Mitigation', 2, year, gross * mitigation_weight FROM finance_rows
    UNION ALL
    SELECT 8, extending_agency, climate_aid_type,
        list_position(['Adaptation', 'Mitigation', 'Cross-cutting'], climate_aid_type), year,
        gross * climate_weight
    FROM finance_rows WHERE climate_aid_type <> 'None'
),
cells AS (
    SELECT sheet, extending_agency, label, row_order, year,
        CASE WHEN count(term) = count(*) THEN sum(term) END AS value
    FROM terms GROUP BY ALL
),
totals AS (
    SELECT sheet, extending_agency,
        if(sheet = 6, 'Total climate finance', 'Total earmarked climate finance'), 4, year,
        coalesce(sum(value), 0)
    FROM cells WHERE sheet <> 7 GROUP BY sheet, extending_agency, year
)
SELECT
    ['climate_finance', 'climate_finance_type_2levs', 'climate_finance_type_3levs'][sheet - 5]
        AS table_name,
    *
FROM (SELECT * FROM cells UNION ALL SELECT * FROM totals)
