-- uses: core_rows
WITH paid AS (
    SELECT agreement_partner, year, count(*) AS payment_count,
        coalesce(sum(disbursed_nok), 0) / 1e6 AS core_mnok,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals
    FROM core_rows
    GROUP BY agreement_partner, year
)
SELECT p.agreement_partner, p.year,
    CASE
        WHEN s.year IS NOT NULL THEN 'null_share'
        WHEN EXISTS (
            SELECT 1 FROM imputed_shares o
            WHERE o.year = p.year
                AND translate(trim(o.agreement_partner, ' '), capitals, lower(capitals))
                    = translate(trim(p.agreement_partner, ' '), capitals, lower(capitals))
        ) THEN 'spelling'
        WHEN EXISTS (
            SELECT 1 FROM imputed_shares o
            WHERE o.agreement_partner IS NOT DISTINCT FROM p.agreement_partner
        ) THEN 'year_missing'
        ELSE 'body_missing'
    END AS cause,
    payment_count, core_mnok
FROM paid p
LEFT JOIN imputed_shares s
    ON s.agreement_partner IS NOT DISTINCT FROM p.agreement_partner AND s.year = p.year
WHERE s.share IS NULL
