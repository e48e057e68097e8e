-- uses: finance_rows, fund_finance_rows, imputed_multilateral_detail
WITH terms AS (
    SELECT agreement_partner, year, 'earmarked' AS channel, gross * climate_weight AS term
    FROM finance_rows WHERE type_of_flow = 'ODA'
    UNION ALL
    SELECT agreement_partner, year, 'fund', gross * climate_weight FROM fund_finance_rows
    UNION ALL
    SELECT agreement_partner, year, 'imputed', climate_aid_mnok
    FROM imputed_multilateral_detail WHERE climate_aid_mnok IS NOT NULL AND year >= 2014
),
cells AS (
    SELECT agreement_partner, year, channel,
        CASE WHEN count(term) = count(*) THEN sum(term) END AS value
    FROM terms GROUP BY ALL
)
SELECT agreement_partner, year,
    max(value) FILTER (channel = 'earmarked') AS earmarked_mnok,
    max(value) FILTER (channel = 'fund') AS fund_mnok,
    max(value) FILTER (channel = 'imputed') AS imputed_mnok,
    coalesce(sum(value), 0) AS total_mnok
FROM cells
GROUP BY ALL
