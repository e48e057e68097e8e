-- uses: agreement_ancestors, aid_rows
SELECT f.agreement_number AS framework_number,
    count(DISTINCT m.agreement_number) AS member_count,
    count(p.entry_id) AS payment_count,
    coalesce(sum(p.net), 0) AS net_mnok,
    coalesce(sum(p.net * p.climate_weight), 0) AS climate_mnok
FROM agreements f
LEFT JOIN agreement_ancestors m ON m.ancestor = f.agreement_number AND m.depth > 0
LEFT JOIN aid_rows p ON p.agreement_number = m.agreement_number
WHERE f.type_of_agreement = 'Rammeavtale'
GROUP BY f.agreement_number
