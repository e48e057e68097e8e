-- uses: aid_rows
WITH cells AS (
    SELECT agreement_number, year,
        CASE WHEN count(net) = count(*) THEN sum(net * climate_weight) END AS value
    FROM aid_rows
    WHERE climate_weight > 0 AND year <= 2025
    GROUP BY ALL
),
terms AS (
    SELECT agreement_number, false AS is_total, year, value FROM cells
    UNION ALL SELECT NULL, true, year, value FROM cells
    UNION ALL SELECT NULL, true, unnest(generate_series(2014, 2025)), 0
)
SELECT agreement_number, is_total,
    sum(value) FILTER (year = 2014) AS y2014,
    sum(value) FILTER (year = 2015) AS y2015,
    sum(value) FILTER (year = 2016) AS y2016,
    sum(value) FILTER (year = 2017) AS y2017,
    sum(value) FILTER (year = 2018) AS y2018,
    sum(value) FILTER (year = 2019) AS y2019,
    sum(value) FILTER (year = 2020) AS y2020,
    sum(value) FILTER (year = 2021) AS y2021,
    sum(value) FILTER (year = 2022) AS y2022,
    sum(value) FILTER (year = 2023) AS y2023,
    sum(value) FILTER (year = 2024) AS y2024,
    sum(value) FILTER (year = 2025) AS y2025
FROM terms
GROUP BY agreement_number, is_total
