-- uses: finance_rows
SELECT 'Adaptation' AS label, 1 AS row_order, year,
    CASE WHEN count(gross) = count(*) THEN sum(gross * adaptation_weight) END AS value
FROM finance_rows GROUP BY year
UNION ALL
SELECT 'Mitigation', 2, year,
    CASE WHEN count(gross) = count(*) THEN sum(gross * mitigation_weight) END
FROM finance_rows GROUP BY year
