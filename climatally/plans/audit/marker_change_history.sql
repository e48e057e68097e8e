WITH yearly AS (
    SELECT agreement_number, year,
        max(if(adaptation_marker IN (1, 2), adaptation_marker, 0)) AS adaptation,
        max(if(mitigation_marker IN (1, 2), mitigation_marker, 0)) AS mitigation,
        coalesce(sum(disbursed_mill_nok), 0) AS net_mnok
    FROM aid_ledger
    WHERE agreement_number IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
)
SELECT agreement_number, year, lag(year) OVER years AS previous_year,
    lag(adaptation) OVER years AS previous_adaptation, adaptation,
    lag(mitigation) OVER years AS previous_mitigation, mitigation,
    net_mnok
FROM yearly
WINDOW years AS (PARTITION BY agreement_number ORDER BY year)
QUALIFY adaptation <> previous_adaptation OR mitigation <> previous_mitigation
