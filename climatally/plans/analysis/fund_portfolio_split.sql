-- uses: investment_rows
SELECT agreement_number, year, portfolio,
    CASE WHEN count(gross) = count(*) THEN sum(gross) END AS gross_mnok,
    CASE WHEN count(gross) = count(*) THEN sum(gross * mitigation_weight) END AS mitigation_mnok
FROM investment_rows
GROUP BY ALL
