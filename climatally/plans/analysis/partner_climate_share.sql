-- uses: aid_rows
SELECT agreement_partner, year,
    CASE WHEN count(net) = count(*) THEN sum(net * adaptation_weight) END AS adaptation_mnok,
    CASE WHEN count(net) = count(*) THEN sum(net * mitigation_weight) END AS mitigation_mnok,
    CASE WHEN count(*) FILTER (earmarked AND net IS NULL) = 0 THEN sum(net) FILTER (earmarked) END
        AS earmarked_mnok,
    adaptation_mnok / nullif(earmarked_mnok, 0) AS adaptation_share,
    mitigation_mnok / nullif(earmarked_mnok, 0) AS mitigation_share
FROM (
    SELECT *,
        type_of_assistance IN ('Bilateral', 'Earmarked to multilaterals', 'Triangular co-operation')
            AS earmarked
    FROM aid_rows
)
GROUP BY agreement_partner, year
