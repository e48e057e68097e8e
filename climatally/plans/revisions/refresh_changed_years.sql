-- uses: winning_corrections, merge_ledger_corrections
WITH touched AS (
    SELECT year FROM aid_ledger WHERE entry_id IN (SELECT entry_id FROM winning_corrections)
    UNION SELECT year FROM winning_corrections WHERE change_type = 'upsert'
)
SELECT year, count(*) AS row_count,
    CASE WHEN count(disbursed_mill_nok) = count(*) THEN sum(disbursed_mill_nok * CASE
        WHEN 2 IN (adaptation_marker, mitigation_marker) THEN 1e0
        WHEN 1 IN (adaptation_marker, mitigation_marker) THEN 0.4e0
        ELSE 0e0
    END) END AS climate_mnok,
    year IN (SELECT year FROM touched WHERE year IS NOT NULL) AS refreshed
FROM merge_ledger_corrections
WHERE type_of_flow = 'ODA' AND type_of_agreement <> 'Rammeavtale' AND year >= 2014
GROUP BY year
