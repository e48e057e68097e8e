-- uses: oda_climate_type_2levs_pst
SELECT
    CASE label WHEN 'Adaptation' THEN 'Tilpasning' WHEN 'Mitigation' THEN 'Utslippsreduksjon' END
        AS label,
    year, round_even((value * 100)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS value
FROM oda_climate_type_2levs_pst
WHERE year > 2014
