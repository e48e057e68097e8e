WITH entries AS (
    SELECT *
    FROM (
        SELECT agreement_partner, 'stored' AS origin, year, share FROM imputed_shares
        UNION SELECT agreement_partner, status, year, share FROM share_releases
    )
    WHERE year IS NOT NULL AND share IS NOT NULL
),
lines AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY agreement_partner
            ORDER BY list_position(['stored', 'official', 'provisional'], origin) NULLS LAST,
                origin NULLS LAST
        )::INTEGER AS row_order
    FROM (SELECT DISTINCT agreement_partner, origin FROM entries)
),
grid AS (SELECT *, unnest((SELECT list(DISTINCT year) FROM entries)) AS year FROM lines)
SELECT g.agreement_partner, g.origin, g.row_order, g.year, count(e.share) AS value_count,
    CASE WHEN count(e.share) = 1 THEN max(e.share) END AS share
FROM grid g
LEFT JOIN entries e
    ON e.agreement_partner IS NOT DISTINCT FROM g.agreement_partner
    AND e.origin IS NOT DISTINCT FROM g.origin
    AND e.year = g.year
GROUP BY g.agreement_partner, g.origin, g.row_order, g.year
