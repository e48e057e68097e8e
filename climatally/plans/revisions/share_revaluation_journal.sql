-- uses: core_rows
WITH valid AS (
    SELECT DISTINCT * FROM share_releases
    WHERE agreement_partner IS NOT NULL AND year IS NOT NULL AND share BETWEEN 0 AND 1
        AND status IN ('official', 'provisional')
),
winners AS (
    SELECT r.release_id, agreement_partner, year,
        max(rival) FILTER (WHERE e.release_id <> r.release_id) AS without_it,
        max(rival) AS with_it
    FROM valid r
    JOIN (
        SELECT *,
            {official: status = 'official', published: published_at, id: release_id, share: share}
                AS rival
        FROM valid
    ) e USING (agreement_partner, year)
    WHERE (e.published_at, e.release_id) <= (r.published_at, r.release_id)
    GROUP BY ALL
)
SELECT release_id, entry_id, agreement_partner, year,
    if(without_it.official OR s.share IS NULL, without_it.share, s.share) AS share_before,
    if(with_it.official OR s.share IS NULL, with_it.share, s.share) AS share_after,
    coalesce(disbursed_nok, 0) * (coalesce(share_after, 0) - coalesce(share_before, 0)) / 1e6
        AS change_mnok
FROM winners
LEFT JOIN imputed_shares s USING (agreement_partner, year)
JOIN core_rows USING (agreement_partner, year)
