-- uses: aid_rows
SELECT year, CASE WHEN count(net) = count(*) THEN sum(net) END AS earmarked_mnok
FROM aid_rows
WHERE type_of_assistance IN ('Bilateral', 'Earmarked to multilaterals', 'Triangular co-operation')
GROUP BY year
