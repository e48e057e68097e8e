-- uses: investment_rows, fund_capitalisation_share
WITH pooled AS (
    SELECT year AS share_year, lag(year) OVER years AS earlier_year,
        lag(total_mnok) OVER years + total_mnok AS pooled_mnok
    FROM fund_capitalisation_share
    WINDOW years AS (ORDER BY year)
)
SELECT share_year, year, entry_id, agreement_number, count(*) AS copies, sum(gross) AS gross_mnok,
    sum(gross / nullif(pooled_mnok, 0)) AS weight,
    sum(gross * mitigation_weight / nullif(pooled_mnok, 0)) AS share_part
FROM investment_rows JOIN pooled ON year IN (earlier_year, share_year)
WHERE portfolio = 'ordinary' AND earlier_year IS NOT NULL
GROUP BY ALL
