-- uses: aid_and_fund_rows
SELECT * FROM aid_and_fund_rows
WHERE type_of_flow = 'OOF' AND type_of_assistance <> 'Administration'
