-- uses: export_line_fields
WITH cleaned AS (
    SELECT *, list_transform(fields, lambda f: nullif(nullif(trim(f, ' '), ''), 'NA')) AS texts
    FROM export_line_fields
    WHERE line_no <> 1
),
numbers AS (
    SELECT *,
        list_transform(texts, lambda t: if(regexp_full_match(t, '-?[0-9]+'), t, NULL)) AS wholes,
        list_transform(list_transform(texts, lambda t: CASE
            WHEN field_separator = ';' AND regexp_full_match(t, '-?[0-9]+(,[0-9]+)?')
                THEN try_cast(replace(t, ',', '.') AS DOUBLE)
            WHEN field_separator <> ';' AND regexp_full_match(t, '-?[0-9]+([.][0-9]+)?')
                THEN try_cast(t AS DOUBLE)
        END), lambda amount: if(isfinite(amount), amount, NULL)) AS amounts
    FROM cleaned
)
SELECT line_id, file_name, line_no, line_text,
    try_cast(wholes[1] AS BIGINT) AS entry_id,
    try_cast(wholes[2] AS INTEGER) AS year,
    texts[3] AS type_of_flow,
    texts[4] AS type_of_agreement,
    texts[5] AS type_of_assistance,
    texts[6] AS extending_agency,
    texts[7] AS agreement_partner,
    texts[8] AS agreement_number,
    texts[9] AS recipient_country,
    texts[10] AS sector,
    try_cast(wholes[11] AS INTEGER) AS adaptation_marker,
    try_cast(wholes[12] AS INTEGER) AS mitigation_marker,
    amounts[13] AS disbursed_nok,
    amounts[14] AS disbursed_mill_nok,
    amounts[15] AS amounts_extended_1000_nok,
    CASE
        WHEN texts[1] IS NOT NULL AND entry_id IS NULL THEN 'entry_id'
        WHEN texts[2] IS NOT NULL AND year IS NULL THEN 'year'
        WHEN texts[11] IS NOT NULL AND adaptation_marker IS NULL THEN 'adaptation_marker'
        WHEN texts[12] IS NOT NULL AND mitigation_marker IS NULL THEN 'mitigation_marker'
        WHEN texts[13] IS NOT NULL AND disbursed_nok IS NULL THEN 'disbursed_nok'
        WHEN texts[14] IS NOT NULL AND disbursed_mill_nok IS NULL THEN 'disbursed_mill_nok'
        WHEN texts[15] IS NOT NULL AND amounts_extended_1000_nok IS NULL
            THEN 'amounts_extended_1000_nok'
    END AS bad_column,
    CASE
        WHEN len(texts) IS DISTINCT FROM 17 THEN 'bad_shape'
        WHEN texts[1] IS NULL THEN 'missing_id'
        WHEN bad_column IS NOT NULL THEN 'bad_number'
    END AS fault
FROM numbers
