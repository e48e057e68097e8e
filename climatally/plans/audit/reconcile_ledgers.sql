WITH pairs AS (
    SELECT entry_id,
        CASE
            WHEN r.entry_id IS NULL THEN 'only_main'
            WHEN m.entry_id IS NULL THEN 'only_report'
            ELSE 'changed'
        END AS status,
        CASE WHEN status = 'changed' THEN concat_ws(',',
            if(m.year IS DISTINCT FROM r.year, 'year', NULL),
            if(m.type_of_flow IS DISTINCT FROM r.type_of_flow, 'type_of_flow', NULL),
            if(m.type_of_agreement IS DISTINCT FROM r.type_of_agreement, 'type_of_agreement', NULL),
            if(m.agreement_number IS DISTINCT FROM r.agreement_number, 'agreement_number', NULL),
            if(m.disbursed_mill_nok IS DISTINCT FROM r.disbursed_mill_nok,
                'disbursed_mill_nok', NULL)
        ) END AS changed_columns,
        m.disbursed_mill_nok AS main_mnok, r.disbursed_mill_nok AS report_mnok
    FROM (SELECT DISTINCT * FROM aid_ledger WHERE type_of_flow IN ('ODA', 'OOF')) m
    FULL JOIN (SELECT DISTINCT * FROM report_ledger WHERE type_of_flow IN ('ODA', 'OOF')) r
        USING (entry_id)
)
SELECT * FROM pairs WHERE changed_columns IS DISTINCT FROM ''
