-- uses: oda_climate
WITH all_aid AS (
    SELECT year,
        CASE WHEN count(disbursed_mill_nok) = count(*) THEN sum(disbursed_mill_nok) END
            AS total_oda_mnok
    FROM report_ledger
    WHERE type_of_flow = 'ODA' AND type_of_agreement <> 'Rammeavtale' AND year > 2014
    GROUP BY year
)
SELECT year, total_oda_mnok, value AS climate_aid_mnok,
    round_even((value / nullif(total_oda_mnok, 0) * 100)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE
        AS aid_pct
FROM all_aid LEFT JOIN (SELECT * FROM oda_climate WHERE row_order = 4) USING (year)
