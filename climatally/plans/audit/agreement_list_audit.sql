WITH listed AS (
    SELECT 'capital_agreements' AS list_name, agreement_number FROM capital_agreements
    UNION ALL SELECT 'climate_fund_agreements', agreement_number FROM climate_fund_agreements
),
booked AS (
    SELECT 'capital_agreements' AS list_name, agreement_number
    FROM aid_ledger WHERE type_of_flow = 'ODA' AND agreement_partner = 'Fund'
    UNION ALL
    SELECT 'climate_fund_agreements', agreement_number
    FROM aid_ledger WHERE type_of_flow = 'OOF' AND extending_agency = 'Fund'
),
numbers AS (
    SELECT * FROM listed
    UNION
    SELECT * FROM booked
    WHERE list_name = 'capital_agreements' AND agreement_number <> 'CAP-22/00000099'
),
counts AS (
    SELECT *,
        (
            SELECT count(*) FROM listed l WHERE l.list_name = n.list_name
                AND l.agreement_number IS NOT DISTINCT FROM n.agreement_number
        ) AS times_listed,
        (
            SELECT count(*) FROM booked b WHERE b.list_name = n.list_name
                AND b.agreement_number IS NOT DISTINCT FROM n.agreement_number
        ) AS ledger_rows
    FROM numbers n
)
SELECT *,
    CASE
        WHEN agreement_number IS NULL THEN 'null_entry'
        WHEN times_listed = 0 THEN 'unlisted'
        WHEN ledger_rows = 0 THEN 'unused'
        WHEN times_listed > 1 THEN 'repeated'
        ELSE 'ok'
    END AS finding
FROM counts
