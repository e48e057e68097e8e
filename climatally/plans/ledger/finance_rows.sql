-- uses: aid_and_fund_rows
SELECT * FROM aid_and_fund_rows WHERE agreement_number <> 'CAP-22/00000099'
