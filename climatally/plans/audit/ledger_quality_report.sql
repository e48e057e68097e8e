WITH tested AS (
    SELECT year,
        year IS NULL AS no_year,
        type_of_agreement IS NULL AS no_agreement_type,
        agreement_number IS NULL AS no_agreement_number,
        coalesce(type_of_flow NOT IN ('ODA', 'OOF', 'Private flows', 'Export credits'), true)
            AS unknown_flow,
        agreement_number IS NOT NULL
            AND agreement_number NOT IN (SELECT agreement_number FROM agreements)
            AS unregistered_agreement,
        recipient_country IS NOT NULL
            AND recipient_country NOT IN (SELECT recipient_country FROM recipients)
            AS unknown_recipient,
        adaptation_marker NOT BETWEEN 0 AND 2 OR mitigation_marker NOT BETWEEN 0 AND 2
            AS bad_marker,
        disbursed_nok IS NULL OR disbursed_mill_nok IS NULL OR amounts_extended_1000_nok IS NULL
            AS missing_amount,
        abs(disbursed_nok - 1e6 * disbursed_mill_nok) > 1 AS unit_mismatch,
        count(*) OVER (PARTITION BY entry_id) > 1 AS repeated_entry
    FROM aid_ledger
)
SELECT year, rule_name, count(*) AS row_count, count(*) FILTER (failed) AS failed_count
FROM tested UNPIVOT INCLUDE NULLS (failed FOR rule_name IN (COLUMNS(* EXCLUDE (year))))
GROUP BY ALL
