-- Every ledger row with its weights, its climate type and its amounts in millions.
SELECT *,
    CASE adaptation_marker WHEN 2 THEN 1e0 WHEN 1 THEN 0.4e0 ELSE 0e0 END AS adaptation_weight,
    CASE mitigation_marker WHEN 2 THEN 1e0 WHEN 1 THEN 0.4e0 ELSE 0e0 END AS mitigation_weight,
    greatest(adaptation_weight, mitigation_weight) AS climate_weight,
    CASE
        WHEN adaptation_weight > 0 AND mitigation_weight > 0 THEN 'Cross-cutting'
        WHEN adaptation_weight > 0 THEN 'Adaptation'
        WHEN mitigation_weight > 0 THEN 'Mitigation'
        ELSE 'None'
    END AS climate_aid_type,
    disbursed_mill_nok AS net,
    CASE WHEN amounts_extended_1000_nok < 0 THEN 0 ELSE amounts_extended_1000_nok / 1000 END
        AS gross
FROM aid_ledger
