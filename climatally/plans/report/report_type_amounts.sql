-- uses: oda_climate_type_2levs
SELECT
    CASE label WHEN 'Adaptation' THEN 'Tilpasning' WHEN 'Mitigation' THEN 'Utslippsreduksjon' END
        AS label,
    year, round_even(value, 0) AS value
FROM oda_climate_type_2levs
WHERE year > 2014
