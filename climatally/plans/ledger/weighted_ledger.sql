-- uses: weighted_rows
SELECT entry_id, year, climate_aid_type,
    net * climate_weight AS climate_aid_nok_mill,
    net * adaptation_weight AS climate_adaptation_nok_mill,
    net * mitigation_weight AS climate_mitigation_nok_mill,
    gross * climate_weight * 1e6 AS climate_aid_nok_gross_fix,
    gross * adaptation_weight AS climate_adaptation_nok_mill_gross_fix,
    gross * mitigation_weight AS climate_mitigation_nok_mill_gross_fix
FROM weighted_rows
