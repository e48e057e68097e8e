WITH winners AS (
    SELECT * FROM share_releases
    WHERE agreement_partner IS NOT NULL AND year IS NOT NULL AND share BETWEEN 0 AND 1
        AND status IN ('official', 'provisional')
    QUALIFY row_number() OVER (
        PARTITION BY agreement_partner, year
        ORDER BY status = 'official' DESC, published_at DESC, release_id DESC
    ) = 1
),
paired AS (
    SELECT agreement_partner, year, s.share AS stored_share, w.share AS released_share,
        w.status, w.release_id,
        w.status = 'official' OR (w.status = 'provisional' AND s.share IS NULL) AS released
    FROM imputed_shares s FULL JOIN winners w USING (agreement_partner, year)
)
SELECT agreement_partner, year,
    if(released, released_share, stored_share) AS share,
    if(released, status, 'stored') AS origin,
    if(released, release_id, NULL) AS release_id
FROM paired
