-- uses: aid_rows
WITH yearly AS (
    SELECT agreement_number, year, max(climate_weight) AS weight,
        coalesce(sum(net * climate_weight), 0) AS mnok
    FROM aid_rows
    GROUP BY ALL
),
compared AS (
    SELECT coalesce(c.year, p.year + 1) AS year,
        CASE
            WHEN p.year IS NULL THEN 'started'
            WHEN c.year IS NULL THEN 'ended'
            WHEN p.weight <> c.weight THEN 're_marked'
            ELSE 'continued'
        END AS cause,
        coalesce(p.mnok, 0) AS earlier, coalesce(c.mnok, 0) AS later
    FROM yearly c
    FULL JOIN yearly p
        ON p.agreement_number IS NOT DISTINCT FROM c.agreement_number AND p.year = c.year - 1
    WHERE p.weight > 0 OR c.weight > 0
)
SELECT year, cause, count(*) AS agreement_count, sum(earlier) AS previous_mnok,
    sum(later) AS current_mnok, sum(later) - sum(earlier) AS change_mnok
FROM compared
WHERE year BETWEEN 2015 AND (SELECT max(year) FROM aid_rows)
GROUP BY year, cause
