-- uses: aid_rows
SELECT entry_id, year,
    CASE climate_aid_type
        WHEN 'Adaptation' THEN 'Tilpasning'
        WHEN 'Mitigation' THEN 'Utslippsreduksjon'
        WHEN 'Cross-cutting' THEN 'Begge'
    END AS label,
    round_even(disbursed_nok, 0) AS net_nok,
    round_even(net, 0) AS net_mnok,
    round_even(amounts_extended_1000_nok, 0) AS gross_1000_nok,
    replace(regexp_replace(tenths::VARCHAR, '[.]0$', ''), '.', ',') AS net_mnok_text
FROM (SELECT *, round_even(net::VARCHAR::DECIMAL(38, 20), 1) AS tenths FROM aid_rows)
