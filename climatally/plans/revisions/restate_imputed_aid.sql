-- uses: core_rows, upsert_share_releases
WITH paid AS (
    SELECT agreement_partner, year, coalesce(sum(disbursed_nok), 0) / 1e6 AS core_mnok
    FROM core_rows
    GROUP BY ALL
)
SELECT p.agreement_partner, p.year, o.share AS old_share, n.share AS new_share, core_mnok,
    core_mnok * coalesce(o.share, 0) AS old_mnok,
    core_mnok * coalesce(n.share, 0) AS new_mnok,
    new_mnok - old_mnok AS change_mnok
FROM paid p
LEFT JOIN imputed_shares o
    ON o.agreement_partner IS NOT DISTINCT FROM p.agreement_partner AND o.year = p.year
LEFT JOIN upsert_share_releases n
    ON n.agreement_partner IS NOT DISTINCT FROM p.agreement_partner AND n.year = p.year
WHERE o.share IS DISTINCT FROM n.share
