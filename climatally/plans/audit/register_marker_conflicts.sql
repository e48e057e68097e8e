-- uses: aid_rows
WITH payments AS (
    SELECT agreement_number, coalesce(net, 0) AS amount, climate_weight,
        CASE a.adaptation_marker
            WHEN 2 THEN 1e0 WHEN 1 THEN 0.4e0 WHEN 0 THEN 0e0 ELSE adaptation_weight
        END AS signed_adaptation,
        CASE a.mitigation_marker
            WHEN 2 THEN 1e0 WHEN 1 THEN 0.4e0 WHEN 0 THEN 0e0 ELSE mitigation_weight
        END AS signed_mitigation,
        signed_adaptation <> adaptation_weight OR signed_mitigation <> mitigation_weight
            AS conflicts
    FROM aid_rows JOIN agreements a USING (agreement_number)
)
SELECT agreement_number, count(*) AS payment_count, count(*) FILTER (conflicts) AS conflict_count,
    sum(amount * climate_weight) AS ledger_mnok,
    sum(amount * greatest(signed_adaptation, signed_mitigation)) AS register_mnok,
    ledger_mnok - register_mnok AS difference_mnok
FROM payments
GROUP BY agreement_number
HAVING conflict_count > 0
