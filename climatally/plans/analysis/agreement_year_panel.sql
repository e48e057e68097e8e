-- uses: agreement_year_matrix
SELECT agreement_number, unnest(generate_series(2015, 2025))::INTEGER AS year,
    unnest([y2015, y2016, y2017, y2018, y2019, y2020, y2021, y2022, y2023, y2024, y2025])
        AS climate_mnok
FROM agreement_year_matrix
WHERE NOT is_total
