-- uses: aid_rows
SELECT year, count(*) AS row_count, count(*) FILTER (copy_no > 1) AS extra_rows,
    coalesce(sum(net * climate_weight), 0) AS climate_mnok,
    coalesce(sum(net * climate_weight) FILTER (copy_no > 1), 0) AS overcounted_mnok,
    overcounted_mnok / nullif(climate_mnok, 0) * 100 AS overcounted_pct
FROM (
    SELECT *, row_number() OVER (PARTITION BY entry_id) AS copy_no
    FROM aid_rows
    WHERE climate_weight > 0
)
GROUP BY year
