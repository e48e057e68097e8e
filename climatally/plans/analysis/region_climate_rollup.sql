-- uses: climate_aid_by_country
WITH countries AS (
    SELECT year, recipient_region, recipient_country, climate_mnok
    FROM climate_aid_by_country LEFT JOIN recipients USING (recipient_country)
),
world AS (SELECT year, coalesce(sum(climate_mnok), 0) AS world_mnok FROM countries GROUP BY year),
levels AS (
    SELECT 'country' AS geo_level, * FROM countries
    UNION ALL
    SELECT 'region', year, recipient_region, NULL, coalesce(sum(climate_mnok), 0)
    FROM countries GROUP BY year, recipient_region
    UNION ALL
    SELECT 'world', year, NULL, NULL, world_mnok FROM world
)
SELECT levels.*, climate_mnok / nullif(world_mnok, 0) AS world_share
FROM levels JOIN world USING (year)
