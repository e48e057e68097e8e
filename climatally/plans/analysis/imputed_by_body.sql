-- uses: core_rows
SELECT s.agreement_partner, s.year, s.share, count(p.entry_id) AS payment_count,
    sum(p.disbursed_nok * s.share) / 1e6 AS climate_aid_mnok,
    sum(p.gross * s.share) AS climate_finance_mnok
FROM imputed_shares s
LEFT JOIN core_rows p
    ON p.agreement_partner IS NOT DISTINCT FROM s.agreement_partner AND p.year = s.year
WHERE s.year >= 2014
GROUP BY ALL
