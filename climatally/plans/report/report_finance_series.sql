-- uses: climate_finance
SELECT year,
    round_even(max(value) FILTER (row_order = 1) + max(value) FILTER (row_order = 2), 0)
        AS earmarked_mnok,
    round_even(max(value) FILTER (row_order = 3), 0) AS multilateral_mnok,
    round_even(max(value) FILTER (row_order = 4), 0) AS total_mnok
FROM climate_finance
WHERE year > 2014
GROUP BY year
