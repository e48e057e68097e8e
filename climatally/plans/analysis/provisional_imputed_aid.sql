-- uses: core_rows
WITH paid AS (
    SELECT agreement_partner, year, sum(disbursed_nok) / 1e6 AS core_mnok
    FROM core_rows
    GROUP BY ALL
)
SELECT p.*, s.share, s.year AS share_year,
    CASE WHEN s.year = p.year THEN 'published' WHEN s.year < p.year THEN 'provisional' ELSE 'none'
    END AS basis,
    p.core_mnok * s.share AS climate_aid_mnok
FROM paid p
LEFT JOIN imputed_shares s
    ON s.agreement_partner IS NOT DISTINCT FROM p.agreement_partner
    AND s.year <= p.year AND s.share IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.agreement_partner, p.year ORDER BY s.year DESC) = 1
